-- One row per post and subject tag.
SELECT id, blog, year, len(tag_set) AS set_size, unnest(tag_set) AS tag
FROM {{parts/posts}}
