"""Tests for atomic multi-table publishing, with failures injected at each step."""

import sys
import threading

import pytest

from authsift import cli
from authsift.session import run_together
from authsift.sources import publishing
from authsift.sources.publishing import Publication


@pytest.fixture
def board(spark, tmp_path):
    store = Publication(spark, str(tmp_path))
    publish(spark, store, alerts=1, cards=1)
    return store


def publish(
    spark, store: Publication, keep_others: bool = False, **row_counts: int
) -> None:
    with store.draft(keep_others) as draft:
        for name, row_count in row_counts.items():
            draft.write(name, spark.range(row_count))


def count_table_rows(snapshot) -> dict[str, int]:
    return {name: snapshot.table(name).count() for name in snapshot.folders}


def test_readers_get_snapshot_isolation(spark, board):
    initial_snapshot = board.edition()
    with board.draft() as draft:
        draft.write("alerts", spark.range(0))
        draft.write("cards", spark.range(2))
        assert count_table_rows(board.edition()) == {"alerts": 1, "cards": 1}
    assert count_table_rows(board.edition()) == {"alerts": 0, "cards": 2}
    assert count_table_rows(initial_snapshot) == {"alerts": 1, "cards": 1}


def test_other_tables_are_carried_forward_only_with_keep_others(spark, board):
    publish(spark, board, keep_others=True, alerts=3)
    assert count_table_rows(board.edition()) == {"alerts": 3, "cards": 1}
    assert board.edition().folders["cards"] == board.edition(1).folders["cards"]
    publish(spark, board, alerts=4)
    assert count_table_rows(board.edition()) == {"alerts": 4}


def test_failed_draft_rolls_back_only_its_own_files(spark, board, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="no room"), board.draft() as draft:
        draft.write("alerts", spark.range(2))
        draft.write(
            "cards", spark.range(2).filter("assert_true(id < 1, 'no room') IS NULL")
        )
    with pytest.raises(
        RuntimeError, match="not written to their end: cards"
    ), board.draft() as draft:
        draft.path("cards")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_crash_during_manifest_write_leaves_current_snapshot_unchanged(
    spark, board, monkeypatch
):
    def crash_mid_write(spark, path: str, text: str) -> None:
        with open(f"{path}.unfinished", "w") as file:
            file.write(text[:9])
        raise SystemExit

    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(publishing, "create_text_file", crash_mid_write)
        publish(spark, board, alerts=2, cards=2)
    assert (
        count_table_rows(board.edition()) == {"alerts": 1, "cards": 1}
        and len(board.unused_folders()) == 2
    )
    publish(spark, board, alerts=3, cards=3)
    assert (board.edition().number, count_table_rows(board.edition())) == (
        2,
        {"alerts": 3, "cards": 3},
    )


def inject_concurrent_publish(
    monkeypatch, concurrent_publish, then=lambda: None
) -> None:
    """Run ``concurrent_publish`` after the next writer picks its version but before it writes its manifest."""
    original_create = publishing.create_text_file

    def create_after_concurrent_publish(*args) -> None:
        monkeypatch.setattr(publishing, "create_text_file", original_create)
        concurrent_publish()
        original_create(*args)
        then()

    monkeypatch.setattr(publishing, "create_text_file", create_after_concurrent_publish)


def test_version_conflict_resolves_to_one_complete_snapshot(spark, board, monkeypatch):
    """The slower writer is killed before it can detect the conflict."""
    inject_concurrent_publish(
        monkeypatch, lambda: publish(spark, board, alerts=2, cards=2), then=sys.exit
    )
    with pytest.raises(SystemExit):
        publish(spark, board, alerts=3, cards=3)
    assert board.numbers() == [1, 2] and set(
        count_table_rows(board.edition()).values()
    ) in ({2}, {3})


@pytest.mark.parametrize("editions", [1, 2])
def test_partial_refresh_merges_with_concurrent_commits(
    spark, board, monkeypatch, editions
):
    inject_concurrent_publish(
        monkeypatch,
        lambda: [publish(spark, board, alerts=2, cards=2) for _ in range(editions)],
    )
    publish(spark, board, keep_others=True, alerts=3)
    assert count_table_rows(board.edition()) == {"alerts": 3, "cards": 2}


def test_full_snapshot_is_not_reverted_by_concurrent_partial_refresh(
    spark, board, monkeypatch
):
    inject_concurrent_publish(
        monkeypatch, lambda: publish(spark, board, keep_others=True, alerts=3)
    )
    publish(spark, board, alerts=2, cards=2)
    assert (board.edition().number, count_table_rows(board.edition())) == (
        3,
        {"alerts": 2, "cards": 2},
    )


def test_concurrent_refreshes_both_commit_when_both_detect_conflict(
    spark, board, monkeypatch
):
    original_create = publishing.create_text_file
    barrier = threading.Barrier(2, timeout=60)

    def create_with_barrier(*args) -> None:
        barrier.wait()
        original_create(*args)
        barrier.wait()

    monkeypatch.setattr(publishing, "create_text_file", create_with_barrier)
    run_together(
        spark,
        lambda: publish(spark, board, True, alerts=2),
        lambda: publish(spark, board, True, cards=3),
    )
    assert count_table_rows(board.edition()) == {"alerts": 2, "cards": 3}


def test_snapshot_restore_retention_and_views(spark, board, tmp_path, capsys):
    publish(spark, board, keep_others=True, alerts=2)
    assert board.unused_folders(keep_editions=1) == [
        f"{tmp_path}/{board.edition(1).folders['alerts']}"
    ]
    cli.main(["editions", str(tmp_path), "--restore", "1"])
    assert capsys.readouterr().out.startswith(
        f"edition 3\nalerts\t{tmp_path}/{board.edition(1).folders['alerts']}\n"
    )
    assert board.unused_folders() == []
    board.edition().create_views("board_")
    assert spark.sql("SELECT count(*) FROM board_alerts").first()[0] == 1


def test_raises_on_missing_snapshot_unknown_table_or_invalid_name(
    spark, board, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Publication(spark, f"{tmp_path}/elsewhere").edition()
    with pytest.raises(KeyError):
        board.edition().table("anomalies")
    with pytest.raises(ValueError), board.draft() as draft:
        draft.path("../alerts")
