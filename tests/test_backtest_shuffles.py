"""Tests that the backtest materializes the evaluated users' ratings instead of recomputing them."""

from marquee.plans import backtest


def test_priority_lists_read_materialized_history(spark, odd_site, monkeypatch, capsys):
    original_priority_lists = backtest.priority_lists

    def priority_lists_with_explain(recent, history, graph):
        history.explain()
        return original_priority_lists(recent, history, graph)

    monkeypatch.setattr(backtest, "priority_lists", priority_lists_with_explain)
    backtest.recommender_backtest_job(spark, odd_site)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Join" not in plan
