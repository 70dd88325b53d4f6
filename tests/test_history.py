"""The golden table's history and the record of its refreshes, against a replay of every window."""

from collections import defaultdict

import pytest

from brute_force import as_set, golden_pandas, load_inputs, replay_windows
from feedmaker import envelope, header, hist, item, sched, write_folder
from mirrorflow.plans import golden
from mirrorflow.plans.context import FeedContext
from mirrorflow.specs import PURCHASING
from test_refresh import SNAPSHOT, WINDOWED

DAY = 86_400
# Made-up changes over four days: rows go stale, quantities pass through zero, clients overlap,
# and a change arrives a day after a later one of the same row.
DAYS = [
    *WINDOWED,
    (200, envelope(item(ebeln="4500000002", menge="0.000"), op="UPDATE", cs="30")),
    (220, envelope(sched(ebeln="4500000002", etenr="0003"), cs="31")),
    (DAY + 1, envelope(item(ebeln="4500000002", menge="5.000"), op="UPDATE", cs="32")),
    (DAY + 20, envelope(header(ebeln="4500000003", ERNAM="NEW"), op="UPDATE", cs="33")),
    (DAY + 40, envelope(header(ebeln="4500000003", MANDT="200"), cs="34")),
    (DAY + 60, envelope(item(ebeln="4500000003", menge="0.000"), op="UPDATE", cs="35")),
    (3 * DAY, envelope(item(ebeln="4500000002", menge="0.000"), op="UPDATE", cs="31")),
    (3 * DAY + 20, envelope(header(ebeln="4500000003", bsart="NB"), op="UPDATE", cs="36")),
    (3 * DAY + 40, envelope(header(ebeln="4500000003", MANDT="200", bsart="NB"), op="UPDATE", cs="37")),
    (3 * DAY + 60, envelope(header(), op="UPDATE", cs="38")),
    (3 * DAY + 80, envelope(hist(ebeln="4500000002", menge="0.000"), op="UPDATE", cs="39")),
]


@pytest.fixture(scope="module", params=["made up", "tables"])
def replay(request, spark, tmp_path_factory, sf_small):
    folder = sf_small
    if request.param == "made up":
        folder = write_folder(spark, str(tmp_path_factory.mktemp("days")), DAYS, SNAPSHOT)
    inputs = load_inputs(spark, folder)
    seen = {"sizes": {}, "tables": {}, "fails": defaultdict(list)}

    def watch(start, changed, new, table):
        seen["sizes"][start] = (len(changed), len(as_set(new)))
        seen["tables"][start.date()] = table
        failed = {r.PO_DOC for r in new.itertuples() if r.PO_LINE_QTY == 0}
        for order in changed:
            seen["fails"][order].append((start, order in failed))

    seen["last"] = replay_windows(*inputs, watch=watch)
    seen["start"] = golden_pandas({t: inputs[0][t] for t in PURCHASING}, *inputs[2:])
    return folder, seen


def keyed(rows):
    return {r[:1] + r[1:2] + r[2:3] + r[20:21]: r for r in rows}


def test_table_of_every_day(spark, replay):
    folder, seen = replay
    found = golden.golden_refresh_batch_replay(spark, folder).toPandas()
    days = sorted(found["day"].unique())
    assert {d for d in seen["tables"]} <= set(days)
    table = seen["start"]
    for day in days:
        table = seen["tables"].get(day, table)
        assert keyed(as_set(found[found["day"] == day])).keys() == keyed(as_set(table)).keys()
        # of differing rows with one key any may stand
        assert as_set(found[found["day"] == day]) <= as_set(table)
    last = found[found["day"] == days[-1]]
    assert as_set(last) == as_set(golden.golden_refresh_upsert(spark, folder).toPandas())
    assert len(last) == len(keyed(as_set(last)))


def test_sizes_of_refreshes(spark, replay):
    folder, seen = replay
    found = {r.window_start: (r.changed_orders, r.golden_rows) for r in golden.refresh_batch_sizes(spark, folder).collect()}
    assert found == seen["sizes"]


def test_daily_changes_lead_to_a_full_build(spark, replay):
    folder, _ = replay
    changes = golden.publish_golden_changes(spark, folder).toPandas()
    table = as_set(FeedContext(spark, folder).snapshot_golden().toPandas())
    for day in sorted(changes["day"].unique()):
        own = changes[changes["day"] == day]
        gone, new = (as_set(own[own["op"] == op]) for op in ("remove", "add"))
        assert len(gone) + len(new) == len(own) and gone <= table and not new & table
        table = table - gone | new
        upto = FeedContext(spark, folder, before=f"{day} 23:59:59.999999").golden().toPandas()
        assert table == as_set(upto)
    assert table == as_set(golden.golden_record_full_build(spark, folder).toPandas())


def runs(fails):
    """(failed_at, failures, recovered_at) of each unbroken run of failures."""
    out, current = [], None
    for start, failed in fails:
        if failed:
            current = (current[0], current[1] + 1) if current else (start, 1)
        elif current:
            out.append((*current, start))
            current = None
    return out + ([(*current, None)] if current else [])
