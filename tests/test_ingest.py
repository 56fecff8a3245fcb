"""Line classification, dense numbering and restartable loads."""

import json

import pytest

from conftest import  norm
from postlens.streaming.line_stream import publish

# Made-up dump records for the edge cases of the strict and loose filters.
BASE = {"title": "abcdefghijklmnopqrstu", "media": None, "score": 21, "num_comments": 11,
        "subreddit": "news", "author": "u1", "created_utc": 1590425827, "id": "p1",
        "upvote_ratio": 0.9}


def changed(**kw):
    rec = dict(BASE)
    for k, v in kw.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


SUBMISSION_CASES = [
    (json.dumps(BASE), "kept", "kept"),
    (changed(title="a" * 20), "filtered", "kept"),
    ('{"score": 1, "extra": 1, "extra": 2, ' + json.dumps(BASE)[1:], "kept", "kept"),
    (changed(title="😀" * 11), "filtered", "kept"),
    (changed(score=20), "filtered", "kept"),
    (changed(num_comments=10), "filtered", "kept"),
    (changed(media={}), "filtered", "filtered"),
    (changed(media="null"), "filtered", "filtered"),
    (changed(media=KeyError), "bad", "bad"),
    (changed(media=KeyError, title="a" * 20), "filtered", "bad"),
    (changed(title=KeyError), "bad", "kept"),
    (changed(title=None), "bad", "kept"),
    (changed(upvote_ratio=KeyError), "kept", "kept"),
    ('{"title": "abc', "bad", "bad"),
    ("", "bad", "bad"),
    ("[1]", "bad", "bad"),
    ("null", "bad", "bad"),
    (json.dumps(BASE) + " trailing", "bad", "bad"),
    (json.dumps(BASE) + "}", "bad", "bad"),
    (json.dumps(BASE) + "] {}", "bad", "bad"),
    ("  " + json.dumps(BASE) + "\r", "kept", "kept"),
    (" " + json.dumps(BASE), "bad", "bad"),
]

COMMENT_CASES = [
    ('{"body": "%s"}' % ("b" * 21), "kept", "kept"),
    ('{"body": "%s"}' % ("b" * 20), "filtered", "kept"),
    ('{"body": "[deleted]"}', "filtered", "kept"),
    ('{"score": 1}', "bad", "bad"),
    ('{"body": null}', "bad", "kept"),
]


def lines_frame(spark, lines, name="submissions/RS_2020-07.zst"):
    return spark.createDataFrame([(name, i, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no long, line string")


FILES = ["submissions/RS_2020-07.zst", "submissions/RS_2020-08.zst"]


def _copy(spark, sf01, scratch):
    path = f"{scratch}/submissions"
    spark.read.parquet(f"{sf01}/submissions.parquet").write.parquet(path)
    return path


def test_publish_without_staged_lines(spark, scratch):
    for kind in ("submissions", "comments"):
        assert publish(spark, f"{scratch}/none", kind, f"{scratch}/{kind}", ["RC_2020-07.zst"]).count() == 0
