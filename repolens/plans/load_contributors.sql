SELECT DISTINCT CAST(actor_id AS VARCHAR) || '_' || CAST(repo_id AS VARCHAR) AS id, actor_id, repo_id AS repository_id
FROM checked WHERE reason IS NULL AND type = 'PushEvent'
