SELECT tag, coalesce(COLUMNS('^[0-9]+$'), 0)
FROM (
    PIVOT {{top_tags_ranked}}
    ON year IN (2008, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018, 2019)
    USING max(uses) GROUP BY tag
)
