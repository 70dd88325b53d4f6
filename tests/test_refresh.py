from threading import Barrier

from feedmaker import envelope, header, hist, item, sched, write_folder
from brute_force import as_set, load_inputs, replay_windows
from mirrorflow.operators.golden import GOLDEN_KEY
from mirrorflow.plans import golden
from mirrorflow.session import at_once

# Changes spread over windows, made up to make golden rows go stale in
# upsert mode: the header flips away from UB and back, a delivery stops
# qualifying, a schedule line arrives late, changes arrive out of order.
WINDOWED = [
    (0, envelope(header(), cs="1")),
    (1, envelope(item(), cs="2")),
    (2, envelope(sched(), cs="3")),
    (3, envelope(hist(belnr="5000000001"), cs="4")),
    (4, envelope(hist(belnr="5000000002"), cs="5")),
    (20, envelope(hist(belnr="5000000001", menge="0.000"), op="UPDATE", cs="6")),
    (21, envelope(item(menge="8.000"), op="UPDATE", cs="7")),
    (40, envelope(header(bsart="NB"), op="UPDATE", cs="8")),
    (41, envelope(item(menge="9.000"), op="UPDATE", cs="9")),
    (60, envelope(item(ebeln="4500000002"), cs="10")),
    (61, envelope(header(ebeln="4500000002", bsart="STO"), cs="11")),
    (62, envelope(sched(ebeln="4500000002"), cs="12")),
    (63, envelope(hist(ebeln="4500000002"), cs="13")),
    (64, envelope(item(ebeln="4500000002", menge="1.000"), op="UPDATE", cs="9")),
    (80, envelope(header(ebeln="4500000002", bsart="STO", ERNAM="LATE"), op="UPDATE", cs="14")),
    (80, envelope(sched(ebeln="4500000002", etenr="0002"), cs="15")),
    (95, envelope(header(ebeln="4500000002", bsart="NB"), op="UPDATE", cs="16")),
    (96, envelope(header(ebeln="4500000002", bsart="UB"), op="UPDATE", cs="17")),
    (110, envelope(hist(ebeln="4500000002", belnr="5000000009", VGABE="1"), cs="18")),
]
SNAPSHOT = {"EKKO": [header(ebeln="4500000003")], "EKPO": [item(ebeln="4500000003")],
            "EKET": [sched(ebeln="4500000003")], "EKBE": [hist(ebeln="4500000003")]}


def test_upsert_matches_window_replay(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "w"), WINDOWED, SNAPSHOT)
    expected = as_set(replay_windows(*load_inputs(spark, folder)))
    got = as_set(golden.golden_refresh_upsert(spark, folder).toPandas())
    assert got == expected
    kept = {tuple(r[k] for k in GOLDEN_KEY): r for r in golden.golden_refresh_upsert(spark, folder).collect()}
    full = {tuple(r[k] for k in GOLDEN_KEY): r for r in golden.golden_record_full_build(spark, folder).collect()}
    stale = {k: "changed" if k in full else "gone" for k, r in kept.items() if full.get(k) != r}
    assert stale
    assert {tuple(r)[:4]: r.status for r in golden.stale_golden_rows(spark, folder).collect()} == stale


def test_replace_matches_window_replay_and_full_build(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "r"), WINDOWED, SNAPSHOT)
    expected = as_set(replay_windows(*load_inputs(spark, folder), mode="replace"))
    assert as_set(golden.golden_refresh_replace(spark, folder).toPandas()) == expected
    assert as_set(golden.golden_record_full_build(spark, folder).toPandas()) == expected


def test_upsert_matches_window_replay_on_test_tables(spark, sf_small):
    expected = as_set(replay_windows(*load_inputs(spark, sf_small)))
    assert as_set(golden.golden_refresh_upsert(spark, sf_small).toPandas()) == expected


def test_stale_rows_are_found_without_typing_the_feed_again(spark, tmp_path):
    stale = golden.stale_golden_rows(spark, write_folder(spark, str(tmp_path / "s"), WINDOWED, SNAPSHOT))
    assert not [f for f in stale.inputFiles() if "decoded_feed" in f]


def test_independent_steps_run_side_by_side(spark):
    both = Barrier(2, timeout=30)  # passed only when two steps wait at it together

    def step(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, lambda: step(1), lambda: step(2)) == [1, 2]
