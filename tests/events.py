"""Made-up archive lines for tests."""

import json

from repolens.schemas import ARCHIVE_SCHEMA


def line(file, no, etype, payload, actor=1, login="alice", repo=10, repo_name="o/r", event_id=None, ts=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {"event_id": event_id or f"{file}:{no}", "archive_file": file, "line_no": no, "type": etype,
            "created_at": ts or "2023-08-01T10:00:00Z", "actor_id": actor, "actor_login": login,
            "actor_display_login": login, "actor_gravatar_id": "", "actor_url": f"u/{login}",
            "actor_avatar_url": f"a/{login}", "repo_id": repo, "repo_name": repo_name, "repo_url": f"r/{repo}",
            "public": True, "payload": text}


def archive_frame(spark, rows):
    return spark.createDataFrame([tuple(row[f.name] for f in ARCHIVE_SCHEMA) for row in rows], ARCHIVE_SCHEMA)


def push(push_id, ref="refs/heads/main", commits=2):
    return {"push_id": push_id, "ref": ref, "size": commits, "distinct_size": commits,
            "commits": [{"sha": f"s{push_id}{i}", "message": f"m{i}", "author": {"name": "n", "email": "e@x.com"}}
                        for i in range(commits)]}


def issue(state="open", closed=None, title="t", labels=(), id=500, number=120, created="2023-07-01T00:00:00Z",
          updated="2023-08-01T00:00:00Z"):
    return {"id": id, "number": number, "title": title, "body": "b", "state": state, "created_at": created,
            "updated_at": updated, "closed_at": closed, "labels": [{"name": n} for n in labels], "reactions": {"+1": 1}}
