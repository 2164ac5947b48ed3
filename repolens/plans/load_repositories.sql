SELECT id, s.name, s.url FROM (
    SELECT repo_id AS id, arg_min({'name': repo_name, 'url': repo_url}, seq) AS s
    FROM checked WHERE reason IS NULL GROUP BY repo_id)
