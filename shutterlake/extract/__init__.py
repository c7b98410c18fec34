"""Jobs that parse HTML pages and image bytes. Payloads are parsed in the scan stage and never shuffled."""

from pyspark import cloudpickle

from shutterlake.extract import charsets, exif, image_headers, markup

# Pickle the per-document parser modules by value so executors do not need this package installed.
for _helper in (charsets, exif, image_headers, markup):
    cloudpickle.register_pickle_by_value(_helper)
