"""Publishing result tables as SQL views and answering ad-hoc SQL on them.

Views are global temporary views (``global_temp.<name>``), visible to every
session of the application without a metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# View names of the published tables; the daily summary is also published
# under the misspelt name that existing users query.
SUMMARY_VIEWS = {
    "historical_summ": "daily",
    "histoical_summ": "daily",
    "weekly_summ": "weekly",
    "monthly_summ": "monthly",
    "rsi_14": "rsi",
}


def publish_views(tables: dict[str, DataFrame], extra: dict[str, DataFrame] | None = None) -> list[str]:
    """Register the summary tables (and any ``extra`` views) as global temp views."""
    names = []
    for view, table in SUMMARY_VIEWS.items():
        tables[table].createOrReplaceGlobalTempView(view)
        names.append(view)
    for view, df in (extra or {}).items():
        df.createOrReplaceGlobalTempView(view)
        names.append(view)
    return names


def sql_over_views(spark: SparkSession, query: str) -> DataFrame:
    """Run a user's SQL against the published views (``global_temp.<view>``)."""
    return spark.sql(query)


# An example report users run on the views: per industry and week, the
# number of companies, their mean weekly return and the mean closing RSI.
INDUSTRY_WEEK_REPORT = """
SELECT w.industry,
       w.period_start,
       count(*)                      AS companies,
       avg(w.weekly_return)          AS avg_weekly_return,
       avg(r.rsi)                    AS avg_week_end_rsi
FROM global_temp.weekly_summ w
LEFT JOIN (
    SELECT ISIN_code, date_trunc('week', timestamp) AS week, max_by(rsi, timestamp) AS rsi
    FROM global_temp.rsi_14
    GROUP BY ISIN_code, date_trunc('week', timestamp)
) r ON r.ISIN_code = w.ISIN_code AND CAST(r.week AS DATE) = w.period_start
GROUP BY w.industry, w.period_start
"""
