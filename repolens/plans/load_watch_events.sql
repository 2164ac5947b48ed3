SELECT row_number() OVER (ORDER BY seq) AS id, actor_id, repo_id AS repository_id
FROM checked WHERE reason IS NULL AND type = 'WatchEvent'
