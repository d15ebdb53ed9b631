"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes, over the five source tables registered as views
under their own names, what the job of the same purpose returns.  Tests run
both and compare the rows; the jobs themselves never use these.
"""

# Loadable rows of one extract: distinct rows whose non-null key carries one row.
_LOADABLE = """
    {name} AS (SELECT DISTINCT * EXCLUDE (extract_date) FROM {table} WHERE extract_date = DATE '{date}'),
    {name}_keys AS (SELECT {key} FROM {name} WHERE {not_null} GROUP BY {key} HAVING count(*) = 1),
    {name}_ok AS (SELECT {name}.* FROM {name} JOIN {name}_keys USING ({key}))"""


def _loadable(name: str, table: str, key: str, date: str) -> str:
    not_null = " AND ".join(f"{k.strip()} IS NOT NULL" for k in key.split(","))
    return _LOADABLE.format(name=name, table=table, key=key, date=date, not_null=not_null)


def _dim_products_source(date: str) -> str:
    return f"""
WITH {_loadable('p', 'product_extracts', 'product_id', date)},
{_loadable('c', 'category_extracts', 'category_id', date)}
SELECT CAST(p_ok.product_id AS BIGINT) AS ProductID,
       substring(p_ok.product_name, 1, 100) AS ProductName,
       CAST(p_ok.category_id AS INTEGER) AS ProductCategoryID,
       substring(c_ok.category_name, 1, 100) AS ProductCategoryName
FROM p_ok JOIN c_ok ON p_ok.category_id = c_ok.category_id
"""


def _dim_customers_source(date: str) -> str:
    return f"""
WITH {_loadable('k', 'customer_extracts', 'customer_id', date)}
SELECT customer_id AS CustomerID,
       substring(company_name, 1, 100) AS CustomerName,
       substring(city, 1, 100) AS CustomerCity,
       substring(country, 1, 100) AS CustomerCountry
FROM k_ok
"""


def _first_load(source_sql: str, key: str, surrogate: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {key}) AS BIGINT) AS {surrogate}, s.*,
       CAST(20000101 AS INTEGER) AS StartDate, CAST(NULL AS INTEGER) AS EndDate, 'Yes' AS IsCurrent
FROM ({source_sql}) s
"""


SCAN_SOURCE_EXTRACT_SQL = """
SELECT order_id, product_id, unit_price, quantity FROM order_details WHERE extract_date = DATE '2000-07-01'
"""

COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, extract_date, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY extract_date"
    for t in ("category_extracts", "product_extracts", "customer_extracts", "order_headers", "order_details")
)

DIM_PRODUCTS_SOURCE_SQL = _dim_products_source("2000-07-01")

DIM_CUSTOMERS_SOURCE_SQL = _dim_customers_source("2000-07-01")

STAMPED_PRODUCTS_SQL = f"""
SELECT s.*, CAST(20000701 AS INTEGER) AS StartDate, CAST(NULL AS INTEGER) AS EndDate,
       CAST(1 AS INTEGER) AS IsCurrent
FROM ({DIM_PRODUCTS_SOURCE_SQL}) s
"""

FIRST_LOAD_DIM_PRODUCTS_SQL = _first_load(DIM_PRODUCTS_SOURCE_SQL, "ProductID", "ProductKey")

FIRST_LOAD_DIM_PRODUCTS_1998_SQL = _first_load(_dim_products_source("1998-07-01"), "ProductID", "ProductKey")

FIRST_LOAD_DIM_CUSTOMERS_SQL = _first_load(DIM_CUSTOMERS_SOURCE_SQL, "CustomerID", "CustomerKey")

ORDERS_OF_KNOWN_CUSTOMERS_SQL = f"""
SELECT order_id, customer_id, order_date, entered_at FROM order_headers
WHERE extract_date = DATE '2000-07-01'
  AND customer_id IN (SELECT CustomerID FROM ({DIM_CUSTOMERS_SOURCE_SQL}) k)
"""

ORDER_DATE_KEYS_SQL = """
SELECT order_id, customer_id, OrderDateKey FROM (
  SELECT DISTINCT order_id, customer_id, order_date, entered_at,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS OrderDateKey
  FROM order_headers WHERE extract_date = DATE '2000-07-01') h
WHERE OrderDateKey BETWEEN 19900101 AND 19991231
"""

PRICE_TO_DECIMAL_SQL = """
SELECT order_id, product_id, unit_price,
       CASE WHEN abs(round(unit_price, 2)) <= 99999999.99 THEN CAST(round(unit_price, 2) AS DECIMAL(10,2)) END
         AS price_2dp,
       coalesce(abs(round(unit_price, 2)) <= 99999999.99, true) AS fits
FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM order_details WHERE extract_date = DATE '2000-07-01') d
"""

FIRST_LOAD_FACT_ORDERS_SQL = f"""
WITH dp AS ({FIRST_LOAD_DIM_PRODUCTS_SQL}),
     dc AS ({FIRST_LOAD_DIM_CUSTOMERS_SQL}),
{_loadable('l', 'order_details', 'order_id, product_id', '2000-07-01')},
{_loadable('h', 'order_headers', 'order_id', '2000-07-01')}
SELECT CAST(l_ok.order_id AS BIGINT) AS OrderID, dc.CustomerKey,
       CAST(year(h_ok.order_date) * 10000 + month(h_ok.order_date) * 100 + day(h_ok.order_date) AS INTEGER)
         AS OrderDateKey,
       dp.ProductKey,
       CAST(round(l_ok.unit_price, 2) AS DECIMAL(10,2)) AS ActualOrderUnitPrice,
       CAST(l_ok.quantity AS INTEGER) AS ActualOrderQuantity
FROM l_ok
JOIN h_ok ON l_ok.order_id = h_ok.order_id
JOIN dc ON h_ok.customer_id = dc.CustomerID
JOIN dp ON l_ok.product_id = dp.ProductID
WHERE h_ok.order_date >= TIMESTAMP '1990-01-01' AND h_ok.order_date < TIMESTAMP '2000-01-01'
  AND (l_ok.unit_price IS NULL OR abs(round(l_ok.unit_price, 2)) <= 99999999.99)
"""

_KEYS = {
    "category_extracts": ["category_id"],
    "product_extracts": ["product_id"],
    "customer_extracts": ["customer_id"],
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
}


def _quarantine(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    text = " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"""
SELECT '{table}' AS table_name, extract_date, {text} AS business_key, 'conflicting_key' AS reason,
       CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT extract_date, {key_list}, count(*) AS n FROM {table} WHERE {not_null}
      GROUP BY ALL) r
WHERE (extract_date, {key_list}) IN (
  SELECT extract_date, {key_list} FROM (SELECT DISTINCT * FROM {table} WHERE {not_null}) d
  GROUP BY extract_date, {key_list} HAVING count(*) > 1)
GROUP BY extract_date, {key_list}
UNION ALL
SELECT '{table}', extract_date, CAST(NULL AS VARCHAR), 'null_key', CAST(count(*) AS BIGINT)
FROM {table} WHERE {any_null} GROUP BY extract_date
"""


QUARANTINE_REPORT_SQL = " UNION ALL ".join(_quarantine(t, k) for t, k in _KEYS.items())


# Loadable rows of every extract: distinct rows whose non-null key carries one row in that extract.
_LOADABLE_BY_EXTRACT = """
    {name} AS (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL),
    {name}_keys AS (SELECT extract_date, {key} FROM {name} GROUP BY extract_date, {key} HAVING count(*) = 1),
    {name}_ok AS (SELECT {name}.* FROM {name} JOIN {name}_keys USING (extract_date, {key}))"""


def _change_summary(dimension: str, view: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, g.e AS extract_date, g.change, CAST(coalesce(n.keys, 0) AS BIGINT) AS keys
FROM (SELECT e, p, change FROM pairs_{dimension},
      (VALUES ('new'), ('returned'), ('changed'), ('unchanged'), ('vanished')) t(change)) g
LEFT JOIN (
  SELECT e, change, count(*) AS keys FROM (
    SELECT pr.e,
           CASE WHEN b.k IS NOT NULL AND a.a1 IS NOT DISTINCT FROM b.a1 AND a.a2 IS NOT DISTINCT FROM b.a2
                     AND a.a3 IS NOT DISTINCT FROM b.a3 THEN 'unchanged'
                WHEN b.k IS NOT NULL THEN 'changed'
                WHEN EXISTS (SELECT 1 FROM {view} o WHERE o.k = a.k AND o.extract_date < pr.p) THEN 'returned'
                ELSE 'new' END AS change
    FROM pairs_{dimension} pr
    JOIN {view} a ON a.extract_date = pr.e
    LEFT JOIN {view} b ON b.extract_date = pr.p AND b.k = a.k
    UNION ALL
    SELECT pr.e, 'vanished'
    FROM pairs_{dimension} pr
    JOIN {view} b ON b.extract_date = pr.p
    WHERE NOT EXISTS (SELECT 1 FROM {view} a WHERE a.extract_date = pr.e AND a.k = b.k)
  ) x GROUP BY e, change
) n ON n.e = g.e AND n.change = g.change
"""


EXTRACT_CHANGE_SUMMARY_SQL = f"""
WITH {_LOADABLE_BY_EXTRACT.format(name='p', table='product_extracts', key='product_id')},
{_LOADABLE_BY_EXTRACT.format(name='c', table='category_extracts', key='category_id')},
{_LOADABLE_BY_EXTRACT.format(name='u', table='customer_extracts', key='customer_id')},
products AS (
  SELECT p_ok.extract_date, p_ok.product_id AS k, substring(p_ok.product_name, 1, 100) AS a1,
         p_ok.category_id AS a2, substring(c_ok.category_name, 1, 100) AS a3
  FROM p_ok JOIN c_ok USING (extract_date, category_id)),
customers AS (
  SELECT extract_date, customer_id AS k, substring(company_name, 1, 100) AS a1,
         substring(city, 1, 100) AS a2, substring(country, 1, 100) AS a3
  FROM u_ok),
pairs_products AS (
  SELECT * FROM (SELECT extract_date AS e, lag(extract_date) OVER (ORDER BY extract_date) AS p
                 FROM (SELECT DISTINCT extract_date FROM product_extracts) d) x WHERE p IS NOT NULL),
pairs_customers AS (
  SELECT * FROM (SELECT extract_date AS e, lag(extract_date) OVER (ORDER BY extract_date) AS p
                 FROM (SELECT DISTINCT extract_date FROM customer_extracts) d) x WHERE p IS NOT NULL)
{_change_summary('products', 'products')}
UNION ALL
{_change_summary('customers', 'customers')}
"""


def _ingest(table: str, keys: list[str], orphans: str) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, t.extract_date,
       CAST(t.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(t.null_keys AS BIGINT) AS null_keys, CAST(coalesce(k.conflicting_keys, 0) AS BIGINT) AS conflicting_keys,
       CAST(coalesce(o.orphan_rows, 0) AS BIGINT) AS orphan_rows
FROM (SELECT extract_date, count(*) AS rows, count(*) FILTER (WHERE {any_null}) AS null_keys
      FROM {table} GROUP BY extract_date) t
JOIN (SELECT extract_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) x
      GROUP BY extract_date) d USING (extract_date)
LEFT JOIN (SELECT extract_date, count(*) AS conflicting_keys FROM (
             SELECT extract_date, {key_list} FROM (SELECT DISTINCT * FROM {table} WHERE {not_null}) x
             GROUP BY extract_date, {key_list} HAVING count(*) > 1) y
           GROUP BY extract_date) k USING (extract_date)
LEFT JOIN ({orphans}) o USING (extract_date)
"""


_NO_ORPHANS = "SELECT CAST(NULL AS DATE) AS extract_date, 0 AS orphan_rows WHERE false"

INGEST_REPORT_SQL = " UNION ALL ".join([
    _ingest("category_extracts", ["category_id"], _NO_ORPHANS),
    _ingest("product_extracts", ["product_id"], """
        SELECT extract_date, count(*) AS orphan_rows FROM product_extracts c
        WHERE category_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM category_extracts p WHERE p.extract_date = c.extract_date AND p.category_id = c.category_id)
        GROUP BY extract_date"""),
    _ingest("customer_extracts", ["customer_id"], _NO_ORPHANS),
    _ingest("order_headers", ["order_id"], """
        SELECT extract_date, count(*) AS orphan_rows FROM order_headers c
        WHERE customer_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM customer_extracts p WHERE p.extract_date = c.extract_date AND p.customer_id = c.customer_id)
        GROUP BY extract_date"""),
    _ingest("order_details", ["order_id", "product_id"], """
        SELECT extract_date, count(*) AS orphan_rows FROM order_details c
        WHERE NOT EXISTS (
                SELECT 1 FROM order_headers p WHERE p.extract_date = c.extract_date AND p.order_id = c.order_id)
           OR (product_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM product_extracts p WHERE p.extract_date = c.extract_date AND p.product_id = c.product_id))
        GROUP BY extract_date"""),
])
