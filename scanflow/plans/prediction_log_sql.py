"""Reference SQL for the prediction-log reports, as written for DuckDB.

Each constant states what the same-named job returns, over the input tables
registered as views under their names. They are slow, direct formulations
(no partial aggregation, a non-equi join for running totals) kept as
executable specifications for the tests.
"""

_RECORDS = """
WITH rec AS (
  SELECT pred_id, any_value(run_id) AS run_id, any_value(batch_id) AS batch_id,
         any_value(sender) AS sender, any_value(model_tag) AS model_tag,
         any_value(label) AS label, any_value(prediction) AS prediction
  FROM prediction_log GROUP BY pred_id
),
scored AS (SELECT * FROM rec WHERE label IS NOT NULL AND prediction IS NOT NULL)"""


def _per_class(keys: str) -> str:
    return f"""{_RECORDS},
cm AS (SELECT {keys}, label, prediction, count(*) AS n FROM scored GROUP BY ALL),
sides AS (
  SELECT {keys}, label AS cls, CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
         n AS act, 0 AS pred FROM cm
  UNION ALL
  SELECT {keys}, prediction AS cls, 0 AS tp, 0 AS act, n AS pred FROM cm
),
k AS (SELECT {keys}, cls, sum(tp) AS tp, sum(act) AS act, sum(pred) AS pred
      FROM sides GROUP BY ALL)"""


def _metrics(keys: str) -> str:
    return f"""{_per_class(keys)}
SELECT {keys}, CAST(sum(act) AS BIGINT) AS n, sum(tp) / sum(act) AS accuracy,
       avg(coalesce(tp / nullif(pred, 0), 0)) AS macro_precision,
       avg(coalesce(tp / nullif(act, 0), 0)) AS macro_recall,
       avg(2 * tp / (act + pred)) AS macro_f1
FROM k GROUP BY ALL"""


CONFUSION_COUNTS_SQL = f"""{_RECORDS}
SELECT run_id, label, prediction, count(*) AS n FROM scored GROUP BY ALL"""

RUN_METRICS_SQL = _metrics("run_id")

ACCURACY_SQL = f"SELECT run_id, n, accuracy FROM ({RUN_METRICS_SQL})"
MACRO_PRECISION_SQL = f"SELECT run_id, macro_precision FROM ({RUN_METRICS_SQL})"
MACRO_RECALL_SQL = f"SELECT run_id, macro_recall FROM ({RUN_METRICS_SQL})"
MACRO_F1_SQL = f"SELECT run_id, macro_f1 FROM ({RUN_METRICS_SQL})"

PER_CLASS_SCORES_SQL = f"""{_per_class("run_id")}
SELECT run_id, cls AS class_label, CAST(tp AS BIGINT) AS tp, CAST(act AS BIGINT) AS actual,
       CAST(pred AS BIGINT) AS predicted,
       coalesce(tp / nullif(pred, 0), 0) AS precision,
       coalesce(tp / nullif(act, 0), 0) AS recall,
       2 * tp / (act + pred) AS f1
FROM k"""

METRICS_BY_SENDER_SQL = _metrics("sender, model_tag")

BATCH_METRICS_SQL = _metrics("run_id, batch_id")

METRICS_SINK_SQL = f"""SELECT run_id, batch_id, n, round(round(accuracy, 12), 4) AS accuracy,
       round(round(macro_precision, 12), 4) AS macro_precision,
       round(round(macro_recall, 12), 4) AS macro_recall,
       round(round(macro_f1, 12), 4) AS macro_f1
FROM ({BATCH_METRICS_SQL})"""

RUNNING_METRICS_SQL = f"""{_RECORDS},
cm AS (SELECT run_id, batch_id, label, prediction, count(*) AS n FROM scored GROUP BY ALL),
b AS (SELECT DISTINCT run_id, batch_id FROM cm),
pooled AS (
  SELECT b.run_id, b.batch_id, c.label, c.prediction, sum(c.n) AS n
  FROM b JOIN cm c ON c.run_id = b.run_id AND c.batch_id <= b.batch_id GROUP BY ALL
),
sides AS (
  SELECT run_id, batch_id, label AS cls, CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
         n AS act, 0 AS pred FROM pooled
  UNION ALL
  SELECT run_id, batch_id, prediction, 0, 0, n FROM pooled
),
k AS (SELECT run_id, batch_id, cls, sum(tp) AS tp, sum(act) AS act, sum(pred) AS pred
      FROM sides GROUP BY ALL),
m AS (
  SELECT run_id, batch_id, CAST(sum(act) AS BIGINT) AS n, sum(tp) / sum(act) AS accuracy,
         avg(coalesce(tp / nullif(pred, 0), 0)) AS macro_precision,
         avg(coalesce(tp / nullif(act, 0), 0)) AS macro_recall,
         avg(2 * tp / (act + pred)) AS macro_f1
  FROM k GROUP BY ALL
)
SELECT run_id, batch_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS BIGINT) AS batches_so_far,
       n, accuracy, macro_precision, macro_recall, macro_f1
FROM m"""

RUN_REPORT_SQL = f"""WITH tags AS (SELECT run_id, min(model_tag) AS model_tag
                     FROM prediction_log GROUP BY run_id),
metrics AS ({_metrics("run_id")}),
batches AS (
  {_RECORDS}
  SELECT run_id, CAST(count(DISTINCT batch_id) AS BIGINT) AS total_batches
  FROM scored GROUP BY run_id
)
SELECT m.run_id, t.model_tag, b.total_batches, m.n, m.accuracy, m.macro_precision,
       m.macro_recall, m.macro_f1
FROM metrics m JOIN batches b USING (run_id) JOIN tags t USING (run_id)"""
