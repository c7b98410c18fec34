-- The definition by brute force, for small tables only.
WITH uses AS {{parts/post_tags}},
candidates AS (
    SELECT a.id AS post_id, b.id AS related_id, CAST(count(*) AS INTEGER) AS shared_tags,
           count(*) / (a.set_size + b.set_size - count(*)) AS similarity
    FROM uses a JOIN uses b ON a.blog = b.blog AND a.tag = b.tag AND a.id <> b.id
    GROUP BY a.id, b.id, a.set_size, b.set_size
)
SELECT post_id,
       CAST(row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_id) AS INTEGER) AS position,
       related_id, shared_tags, similarity
FROM candidates
QUALIFY position <= 3
