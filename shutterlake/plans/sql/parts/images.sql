-- Images with the facts of their post.
SELECT i.*, p.blog, p.year, p.date_published, p.tag_set
FROM blog_images i
JOIN {{parts/posts}} p ON p.id = i.post_id
