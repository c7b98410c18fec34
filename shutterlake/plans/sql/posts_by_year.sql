SELECT * FROM (
    PIVOT (SELECT 'Posts count' AS metric, year FROM {{parts/posts}})
    ON year IN (2008, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018, 2019)
    USING count(*) GROUP BY metric
)
