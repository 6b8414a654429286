"""The wind series is by far a forecast's largest table, so writes and validation need a low per-row cost."""

import re

from galecast.operators.quality import find_orphan_keys
from tests.rows import table, collect_sorted_tuples, make_wind_row


def test_orphan_check_uses_single_column_aggregation_per_foreign_key(spark, capsys):
    winds_df = table(
        spark,
        "wind_series",
        [
            make_wind_row(1, 2),
            make_wind_row(2, 2),
            make_wind_row(2, 1),
            make_wind_row(None, None),
        ],
    )
    orphans_df = find_orphan_keys(
        winds_df,
        {
            key: spark.range(1, 2).toDF(key)
            for key in ("cell_id", "track_id", "type_id")
        },
    )
    orphans_df.explain()
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out
    )
    assert grouping_keys and not any("," in keys for keys in grouping_keys)
    assert collect_sorted_tuples(orphans_df) == [("cell_id", 2, 2), ("track_id", 2, 2)]
