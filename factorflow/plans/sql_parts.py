"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Current rating per pair from the log: the greatest seq wins; the pair is
# kept only when that rating is real (non-null, not NaN, |r| >= 1).
OBSERVED_CTE_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) AS rn
    FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  ) t WHERE rn = 1
),
observed AS (
  SELECT user_id, item_id, rating, seq, batch_no, rated_at FROM latest
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND abs(rating) >= 1
)"""

# Factor rows of both kinds, replays once, with servable flag and the
# finished state of their version.
FACTORS_CTE_SQL = """
factors AS (
  SELECT DISTINCT ON (kind, id, version) * FROM (
    SELECT 'u' AS kind, user_id AS id, version, features, saved_at FROM user_factors
    UNION ALL
    SELECT 'i' AS kind, item_id AS id, version, features, saved_at FROM item_factors
  ) t
),
servable AS (
  SELECT f.kind, f.id, f.version, f.features FROM factors f
  JOIN model_versions m ON m.version = f.version AND m.finished_at IS NOT NULL
  WHERE f.features IS NOT NULL AND len(f.features) = 8
    AND list_bool_and(list_transform(f.features, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
),
model AS (
  SELECT kind, id, version, features FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC) AS rn FROM servable
  ) t WHERE rn = 1
),
newest AS (
  SELECT max(version) AS model_version FROM model_versions WHERE finished_at IS NOT NULL
)"""

# Element f of the seeded initial vector of an id, as a DuckDB list.
INIT_VECTOR_SQL = (
    "list_transform(range(8), lambda f: ('0x' || substr(md5(concat_ws(':', '42', {kind}, CAST({id} AS VARCHAR), "
    "CAST(f AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0::DOUBLE)"
)


def init_vector_sql(kind: str, id_expr: str) -> str:
    """DuckDB expression for the seeded initial vector of ``id_expr``."""
    return INIT_VECTOR_SQL.format(kind=kind, id=id_expr)


def dot_sql(a: str, b: str) -> str:
    """Dot product summed in element order, matching the Spark expression."""
    return " + ".join(f"({a}[{f + 1}] * {b}[{f + 1}])" for f in range(8))
