"""Reference SQL for the image-tree and dictionary jobs, as written for DuckDB.

The tree root is found as in the jobs: everything before the first
``/train/``, ``/dev/`` or ``/test/`` component. Strings sort by code point.
"""

_TREE = """
WITH p AS (
  SELECT path, length, regexp_extract(path, '^.*?/((?:train|dev|test)/.*)$', 1) AS rel
  FROM image_files
),
t AS (SELECT path, length, string_split(rel, '/') AS parts FROM p WHERE rel <> ''),
scan AS (
  SELECT path, parts[1] AS split, parts[2] AS class_name FROM t
  WHERE len(parts) = 3 AND regexp_matches(parts[3], '(?i)(png|jpg)$')
)"""

FOLDER_SCAN_SQL = f"{_TREE}\nSELECT path, split, class_name FROM scan"

IMAGE_FILE_FILTER_SQL = f"""{_TREE}
SELECT path, length FROM t
WHERE len(parts) >= 3 AND regexp_matches(parts[len(parts)], '(?i)(png|jpg)$')"""

CLASS_FROM_PATH_SQL = f"""{_TREE}
SELECT path, parts[len(parts) - 1] AS class_name FROM t WHERE len(parts) >= 3"""

SPLIT_SELECT_SQL = f"{_TREE}\nSELECT path, class_name FROM scan WHERE split = 'train'"

CLASS_INDEX_SQL = f"""{_TREE},
names AS (SELECT class_name FROM class_catalog UNION SELECT class_name FROM scan)
SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INT) AS label
FROM names"""

ATTACH_LABELS_SQL = f"""{_TREE},
names AS (SELECT class_name FROM class_catalog UNION SELECT class_name FROM scan),
dict AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INT) AS label
         FROM names)
SELECT path, class_name, label FROM scan JOIN dict USING (class_name)"""

_CATALOG = """,
dict AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INT) AS label
         FROM (SELECT DISTINCT class_name FROM class_catalog))"""

LABEL_BINARY_SQL = f"""{_TREE}{_CATALOG}
SELECT path, CAST(label AS FLOAT) AS label FROM scan JOIN dict USING (class_name)"""

LABEL_ONE_HOT_SQL = f"""{_TREE}{_CATALOG}
SELECT path, list_transform(range((SELECT count(*) FROM dict)),
                            lambda i: CAST(CASE WHEN i = label THEN 1.0 ELSE 0.0 END AS FLOAT)) AS label
FROM scan JOIN dict USING (class_name)"""

SAMPLE_COUNT_SQL = f"""{_TREE}
SELECT split, class_name, count(*) AS n FROM scan GROUP BY ROLLUP (split, class_name)"""

CLASS_BALANCE_BY_SPLIT_SQL = f"""{_TREE}{_CATALOG},
grid AS (SELECT s.split, d.class_name, d.label
         FROM (VALUES ('train'), ('dev'), ('test')) AS s(split), dict d),
counts AS (SELECT split, class_name, count(*) AS n FROM scan GROUP BY ALL),
j AS (SELECT g.split, g.class_name, g.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
      FROM grid g LEFT JOIN counts c USING (split, class_name))
SELECT split, class_name, label, n,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY split), 0), 0) AS share
FROM j"""

MINI_BATCHES_SQL = f"""{_TREE},
o AS (SELECT path, row_number() OVER (ORDER BY path) - 1 AS p FROM scan)
SELECT path, CAST(p // 8 AS BIGINT) AS batch_no, CAST(p % 8 AS INT) AS slot FROM o"""
