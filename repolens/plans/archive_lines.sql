-- Distinct archive lines with their arrival position and validity, the
-- common part of the archive oracles below (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (archive_file, line_no) * FROM archive_events
), files AS (
    SELECT archive_file,
           list_transform(regexp_extract_all(archive_file, '([0-9]+|[^0-9])', 1),
               lambda x: {'c': CASE WHEN regexp_matches(x, '^[0-9]') THEN '0' ELSE x END,
                     'n': CASE WHEN regexp_matches(x, '^[0-9]') THEN length(ltrim(x, '0')) ELSE 0 END,
                     'd': CASE WHEN regexp_matches(x, '^[0-9]') THEN ltrim(x, '0') ELSE '' END}) AS k
    FROM (SELECT DISTINCT archive_file FROM lines)
), scanned AS (
    SELECT l.*, row_number() OVER (ORDER BY f.k, l.archive_file, l.line_no) AS seq
    FROM lines l JOIN files f USING (archive_file)
), checked AS (
    SELECT *,
        CASE WHEN NOT json_valid(payload) THEN 'bad_json'
             WHEN json_type(payload::JSON) <> 'OBJECT' THEN 'bad_json'
             WHEN type IS NULL OR actor_id IS NULL OR actor_login IS NULL OR repo_id IS NULL THEN 'missing_field'
             WHEN type = 'PushEvent' AND (json_extract_string(payload, '$.push_id') IS NULL
                                          OR json_extract_string(payload, '$.ref') IS NULL) THEN 'missing_field'
             WHEN type = 'ReleaseEvent' AND json_extract_string(payload, '$.release.id') IS NULL THEN 'missing_field'
             WHEN type = 'IssuesEvent' AND json_extract_string(payload, '$.issue.id') IS NULL THEN 'missing_field'
             WHEN type = 'IssueCommentEvent' AND json_extract_string(payload, '$.comment.id') IS NULL THEN 'missing_field'
             WHEN type = 'IssueCommentEvent' AND json_extract_string(payload, '$.issue') IS NOT NULL
                  AND json_extract_string(payload, '$.issue.id') IS NULL THEN 'missing_field'
             WHEN type = 'PullRequestEvent' AND json_extract_string(payload, '$.pull_request.id') IS NULL THEN 'missing_field'
             WHEN type = 'PullRequestReviewEvent' AND (json_extract_string(payload, '$.review.id') IS NULL
                  OR json_extract_string(payload, '$.pull_request.id') IS NULL) THEN 'missing_field'
             WHEN type = 'PullRequestReviewCommentEvent'
                  AND json_extract_string(payload, '$.comment.id') IS NULL THEN 'missing_field'
        END AS reason
    FROM scanned
)
