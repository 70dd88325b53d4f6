"""A mirror whose upserts rewrite only the partitions of the changed orders; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedmaker import envelope, item, write_folder
from mirrorflow.functions.decode import accepted_changes, parse_envelope
from mirrorflow.operators.stored_mirror import StoredMirror
from mirrorflow.plans import mirrors
from mirrorflow.plans.context import FeedContext
from mirrorflow.specs import EKPO

ORDERS = [f"45{k:08d}" for k in range(40)]


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{folder}/rows") for f in names if f.endswith(".parquet")}


def _parts(paths):
    return {int(p.split("order_part=")[1].split("/")[0]) for p in paths}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    messages = [
        (0, envelope(item(ORDERS[3], MENGE="8.000"), cs="5")),
        (1, envelope(item(ORDERS[3], MENGE="7.000"), cs="4")),
        (2, envelope(item("4600000000"), cs="6")),
    ]
    folder = str(tmp_path_factory.mktemp("feed") / "data")
    return write_folder(spark, folder, messages, {"EKPO": [item(o) for o in ORDERS]})


def _changes(ctx, offsets):
    return accepted_changes(parse_envelope(ctx.raw.where(F.col("kafka_offset").isin(offsets))), EKPO)


def _state(mirror):
    return sorted(map(str, mirror.rows().select(*EKPO.names).collect()))


def test_a_batch_rewrites_the_partitions_of_its_orders(spark, feed, tmp_path):
    ctx = FeedContext(spark, feed)
    mirror = StoredMirror(spark, str(tmp_path / "items"), EKPO, parts=16).create(ctx.snapshot("EKPO"))
    before = _files(mirror.folder)
    touched = mirror.apply(_changes(ctx, [0]))
    after = _files(mirror.folder)
    assert len(touched) == 1 and _parts(before - after) == _parts(after - before) == set(touched)
    mirror.apply(_changes(ctx, [1, 2]))  # an older change that comes late, and a new order
    want = sorted(map(str, mirrors.sync_mirror_items(spark, feed).collect()))
    assert _state(mirror) == want
    mirror.apply(_changes(ctx, [0, 1, 2]))
    assert _state(mirror) == want
    assert mirror.apply(_changes(ctx, [])) == []


def test_a_stopped_batch_is_finished_by_the_next(spark, feed, tmp_path, monkeypatch):
    ctx = FeedContext(spark, feed)
    mirror = StoredMirror(spark, str(tmp_path / "items"), EKPO, parts=4).create(ctx.snapshot("EKPO").limit(0))
    assert mirror.rows().count() == 0

    def stop(number):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(mirror, "_put", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            mirror.apply(_changes(ctx, [0]))
    again = StoredMirror(spark, mirror.folder, EKPO, parts=4)
    again.apply(_changes(ctx, [2]))
    assert {(r.EBELN, str(r.MENGE)) for r in again.rows().collect()} == {(ORDERS[3], "8.000"), ("4600000000", "4.000")}


def test_last_day_on_top_equals_the_whole_feed(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    found, want = mirrors.item_mirror_by_partition(spark, folder), mirrors.sync_mirror_items(spark, folder)
    assert found.count() == want.count() and found.exceptAll(want).isEmpty()
