from unittest.mock import patch

from riskengine.sources.lakehouse import Lakehouse
from riskengine.streaming import jobs
from tests.support.compare import values
from tests.support.rows import transfer, write_feeds
from tests.support.shuffles import get_query_plan


def test_fit_prunes_unused_columns_and_scores_skip_extra_rebalance(
    spark, lake, tmp_path, monkeypatch
):
    transfers = [transfer(hour, amount_paid=float(hour)) for hour in (1, 2, 2, 30)]
    plans = []
    original_replace = Lakehouse.replace_partitions

    def capture_plan(lake, table, df, *args):
        plans.append(get_query_plan(df))
        return original_replace(lake, table, df, *args)

    monkeypatch.setattr(Lakehouse, "replace_partitions", capture_plan)
    with patch.object(jobs, "fit_detector", wraps=jobs.fit_detector) as fit_spy:
        scores_df = jobs.stream_anomaly_scoring(
            spark, write_feeds(tmp_path / "in", raw_transactions=transfers), lake
        )
    assert values(scores_df, "amount") == [1, 2, 30]
    assert ["REBALANCE" in plan for plan in plans] == [False]
    assert not {"account_1", "amount_received"} & set(fit_spy.call_args.args[0].columns)
