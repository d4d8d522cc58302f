"""DuckDB SQL for the loaded tables, used by the reference SQL of the reports.

The reference SQL states what a query returns in plain SQL, independently of
the Spark plan, so tests can compare the two. Each loaded table becomes a
CTE ``l_<table>`` over the raw view of the same name: blanks to NULL, rows
with a NULL required column dropped, and the first arrival per key kept
(``row_number() OVER ()`` numbers rows in file order).
"""

from __future__ import annotations

from emporium.sources.catalog import REVIEWS, TABLES

DATETIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    " AND CAST(substr({c}, 18, 2) AS INTEGER) < 60"
    " THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def datetime_sql(c: str) -> str:
    return DATETIME_SQL.format(c=c)


def loaded_cte(name: str) -> str:
    spec = TABLES[name]
    cols = []
    for c in spec.column_names:
        if c in spec.blank_to_null:
            cols.append(f"NULLIF({c}, '') AS {c}")
        else:
            cols.append(c)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.required_columns) or "TRUE"
    raw = f"(SELECT *, row_number() OVER () AS _pos FROM {name})"
    if spec.key:
        keys = ", ".join(spec.key)
        first = (
            f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _pos) AS _rn "
            f"FROM {raw} WHERE {not_null}) WHERE _rn = 1)"
        )
    else:
        first = f"(SELECT * FROM {raw} WHERE {not_null})"
    if name == REVIEWS.name:
        answer = "NULLIF(replace(review_answer_timestamp, chr(13), ''), '')"
        select = (
            "review_id, order_id, review_score, NULLIF(review_comment_title, '') AS review_comment_title, "
            "NULLIF(review_comment_message, '') AS review_comment_message, "
            f"{datetime_sql('review_creation_date')} AS review_creation_date, "
            f"{datetime_sql(answer)} AS review_answer_timestamp"
        )
        inner = f"(SELECT {select} FROM {first})"
        return f"l_{name} AS (SELECT * FROM {inner} WHERE review_creation_date IS NOT NULL)"
    return f"l_{name} AS (SELECT {', '.join(cols)} FROM {first})"


def with_loaded(names: list[str], body: str, extra: str = "") -> str:
    """``WITH`` the loaded tables (and ``extra`` CTEs) followed by ``body``."""
    ctes = ",\n".join(loaded_cte(n) for n in names)
    if extra:
        ctes += ",\n" + extra
    return f"WITH {ctes}\n{body}"


def round_ratio_sql(num: str, den: str, places: int) -> str:
    """``num / den`` of two integer expressions, rounded half away from zero, as DOUBLE."""
    n, d, k = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)", 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {k} END)"
    )


def latest_orders_cte() -> str:
    """``l_latest_orders``: raw orders with the last arrival per order id kept."""
    spec = TABLES["purchase_orders"]
    cols = ", ".join(f"NULLIF({c}, '') AS {c}" if c in spec.blank_to_null else c for c in spec.column_names)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.required_columns)
    return (
        f"l_latest_orders AS (SELECT {', '.join(spec.column_names)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY order_id ORDER BY _pos DESC) AS _rn FROM (SELECT {cols}, row_number() OVER () AS _pos "
        f"FROM purchase_orders) WHERE {not_null}) WHERE _rn = 1)"
    )
