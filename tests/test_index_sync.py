"""Changes between two states of a search index."""

from __future__ import annotations

import json

from webstrata.plans import documents
from webstrata.plans.index_sync import apply_changes, index_changes, run_index_sync


def test_documents_are_compared_by_value(spark):
    fields = spark.createDataFrame([], "id string, n double, at timestamp, tags array<string>").schema
    table = lambda rows: spark.createDataFrame([(k, json.dumps(v) if v is not None else None) for k, v in rows.items()], "id string, doc string")
    day = "2010-01-02T03:04:05Z"
    old = table({"same": {"id": "same", "n": 1.5, "at": day}, "order": {"n": 2, "id": "order", "tags": None}, "changed": {"id": "changed", "tags": ["a", "b"]},
                 "gone": {"id": "gone"}, "later": {"id": "later", "at": day}, "unknown": None})
    new = table({"same": {"id": "same", "n": 1.5, "at": day}, "order": {"id": "order", "n": 2.0}, "changed": {"id": "changed", "tags": ["b", "a"]},
                 "new": {"id": "new"}, "later": {"id": "later", "at": "2010-01-02T03:04:06Z"}, "unknown": {"id": "unknown"}})
    changes = index_changes(old, new, fields)
    assert {r.id: r.action for r in changes.collect()} == {"changed": "replace", "later": "replace", "unknown": "replace", "gone": "delete", "new": "add"}
    synced = apply_changes(old, changes)
    assert index_changes(synced, new, fields).isEmpty()
    assert sorted(apply_changes(synced, changes).collect()) == sorted(synced.collect())


def test_changes_are_sent_in_batches(spark, sf0001, scratch_dir):
    indexed = documents.export_index(spark, sf0001, ("2009-06-01", "2010-01-01")).select("id", "doc").cache()
    sync = lambda out, **kw: run_index_sync(spark, sf0001, indexed, f"{scratch_dir}/{out}", ("2010-01-01", "2010-06-01"), **kw)

    def send(batch, folder=scratch_dir):
        import uuid
        with open(f"{folder}/{uuid.uuid4().hex}.batch", "w") as f:
            json.dump(batch, f)

    actions = sorted(map(tuple, sync("sent", send=send, batch_size=7).collect()))
    import glob
    batches = [json.load(open(p)) for p in glob.glob(f"{scratch_dir}/*.batch")]
    assert max(map(len, batches)) == 7
    sent = [json.loads(m) for b in batches for m in b]
    assert actions and sorted((m["id"], m["action"]) for m in sent) == actions
    assert all(("doc" in m) == (m["action"] != "delete") for m in sent)
    # a repeated run writes the same changes
    assert sorted(map(tuple, sync("bulk").collect())) == actions
    assert sync("bulk").count() == spark.read.text(f"{scratch_dir}/bulk/bulk").count()
