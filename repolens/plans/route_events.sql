SELECT type, count(*) AS events,
       type IN ('PushEvent', 'ReleaseEvent', 'WatchEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent',
                'PullRequestReviewEvent', 'PullRequestReviewCommentEvent') AS routed
FROM checked WHERE reason IS NULL GROUP BY type
