SELECT id, s.gravatar, s.login, s.display_login, s.url, s.avatar_url FROM (
    SELECT actor_id AS id,
           arg_min({'gravatar': actor_gravatar_id, 'login': actor_login, 'display_login': actor_display_login,
                    'url': actor_url, 'avatar_url': actor_avatar_url}, seq) AS s
    FROM checked WHERE reason IS NULL GROUP BY actor_id)
