"""SQL fragments shared by the reference queries of the jobs.

The reference queries state, in plain SQL over the input tables, what a job
returns; the test suite runs them with DuckDB and compares. They are not used
by the jobs themselves.
"""

# The current revision of each key: latest load, then largest rate (NULL lowest).
CURRENT_CTE = """cur AS (
  SELECT location_id, cause_id, sex_id, year_id, location_name, fips, cause_name, sex, mx,
         lower, upper, timezone('UTC', loaded_at) AS loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY location_id, cause_id, sex_id, year_id
          ORDER BY loaded_at DESC, mx DESC NULLS LAST, location_name DESC NULLS LAST,
                   fips DESC NULLS LAST, cause_name DESC NULLS LAST, sex DESC NULLS LAST,
                   lower DESC NULLS LAST, upper DESC NULLS LAST) AS rn
        FROM mortality)
  WHERE rn = 1)"""


def panel_cte(cause_id: int, name: str = "p") -> str:
    """Valid current sex-3 rates of one cause as (location_id, year, value)."""
    return f"""{name} AS (
  SELECT location_id, year_id AS year, mx AS value FROM cur
  WHERE cause_id = {cause_id} AND sex_id = 3 AND year_id BETWEEN 1980 AND 2014
    AND mx IS NOT NULL AND mx >= 0)"""


def complete_cte(panel: str = "p", name: str = "c") -> str:
    """Locations of a panel with all 35 years."""
    return f"{name} AS (SELECT location_id FROM {panel} GROUP BY location_id HAVING count(*) = 35)"


def code_text_sql(x: str) -> str:
    """Canonical county code text: trim, drop one trailing '.0', drop leading zeros."""
    t = f"regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\.0$', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN "
            f"CASE WHEN ltrim({t}, '0') = '' THEN '0' ELSE ltrim({t}, '0') END END")


def finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


def pearson_select(x: str, y: str) -> str:
    """n and NULL-safe Pearson r of x and y over the grouped rows."""
    return (f"regr_count({y}, {x}) AS n, CASE WHEN regr_count({y}, {x}) >= 2 "
            f"AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * "
            f"regr_syy({y}, {x})))) END AS r")


def pooled_model_ctes(cause_id: int, label_year: int, k: int, start_year: int,
                      iterations: int, step: float) -> str:
    """CTEs (for WITH RECURSIVE) of the pooled descent over complete series.

    `ex` holds each complete series as a 35-element list (1980 first), `tr`
    the training examples, and `model` the final weights `w`, the steps run
    `t`, the example count `n` and `bad` (a weight became non-finite).
    """
    s = start_year - 1980 + 1
    e = s + k - 1
    li = label_year - 1980 + 1
    return f"""{CURRENT_CTE}, {panel_cte(cause_id)}, {complete_cte()},
ex AS (SELECT location_id, list(value ORDER BY year) AS v FROM p
       WHERE location_id IN (SELECT location_id FROM c) GROUP BY location_id),
tr AS (SELECT v[{s}:{e}] AS x, v[{li}] AS y FROM ex),
gij AS (SELECT i, j, sum(x[i] * x[j]) AS g FROM tr, range(1, {k + 1}) a(i), range(1, {k + 1}) b(j)
        GROUP BY i, j),
gram AS (SELECT list(r ORDER BY i) AS g FROM (SELECT i, list(g ORDER BY j) AS r FROM gij GROUP BY i)),
xty AS (SELECT list(s ORDER BY i) AS b
        FROM (SELECT i, sum(x[i] * y) AS s FROM tr, range(1, {k + 1}) a(i) GROUP BY i)),
cnt AS (SELECT count(*) AS n FROM tr),
descent AS (
  SELECT 0 AS t, list_transform(range({k}), lambda q: 0.0::DOUBLE) AS w, false AS done,
         false AS bad
  UNION ALL
  SELECT t + 1, w2,
         t + 1 >= 2 AND list_distance(w2, w) < 0.001 * greatest(sqrt(list_inner_product(w2, w2)), 1.0),
         NOT list_bool_and(list_transform(w2, lambda q: isfinite(q)))
  FROM (SELECT d.t, d.w, list_transform(range(1, {k + 1}), lambda i: d.w[i]
          - ({step}::DOUBLE / sqrt(d.t + 1)) * (list_inner_product(gram.g[i], d.w) - xty.b[i]) / cnt.n)
          AS w2
        FROM descent d, gram, xty, cnt WHERE NOT d.done AND NOT d.bad AND d.t < {iterations})),
model AS (SELECT w, t, (SELECT n FROM cnt) AS n, bad FROM descent ORDER BY t DESC LIMIT 1)"""
