"""Reference SQL for the warehouse queries, for checking the Spark jobs.

Each constant is one DuckDB query over the raw tables (registered as views
under their names). It restates the contracts independently of the DataFrame
code: window functions with ``row_number`` instead of struct maxima, explicit
``IS DISTINCT FROM`` history, plain joins. The shared views (contract reports,
staging, facts, history, dimensions, priced lines) are generated once and
prefixed to every query as common table expressions.
"""

from __future__ import annotations

# Text that source systems write for "no value"; compared after trimming.
_MISSING = "('NULL', 'null', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None')"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_t(c)} = '' OR {_t(c)} IN {_MISSING})"


def _whole(c: str, lo: int, hi: int) -> str:
    t = _t(c)
    digits = f"regexp_extract({t}, '^(-?[0-9]+)', 1)"
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.0+)?') "
            f"AND try_cast({digits} AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN try_cast({digits} AS BIGINT) END)")


def _int(c: str) -> str:
    return _whole(c, -2147483648, 2147483647)


def _small(c: str) -> str:
    return _whole(c, -32768, 32767)


def _date(c: str) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def _dec(c: str, i: int, f: int) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]{{1,{i}}}(\\.[0-9]{{1,{f}}})?') "
            f"THEN CAST({t} AS DECIMAL({i + f},{f})) END)")


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'), "
            f"lambda p: CASE WHEN regexp_matches(p, '^[\\p{{L}}\\p{{N}}]') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')")


# column, header, kind, required, max length or digits
_FEEDS = {
    "sales": ("sales_rows", [
        ("order_date", "OrderDate", "date", True, None), ("stock_date", "StockDate", "date", True, None),
        ("order_number", "OrderNumber", "text", True, 20), ("product_key", "ProductKey", "int", True, None),
        ("customer_key", "CustomerKey", "int", True, None), ("territory_key", "TerritoryKey", "int", True, None),
        ("order_line_item", "OrderLineItem", "small", True, None),
        ("order_quantity", "OrderQuantity", "small", True, None)]),
    "returns": ("return_rows", [
        ("return_date", "ReturnDate", "date", True, None), ("territory_key", "TerritoryKey", "int", True, None),
        ("product_key", "ProductKey", "int", True, None), ("return_quantity", "ReturnQuantity", "small", True, None)]),
    "customers": ("customer_extracts", [
        ("customer_key", "CustomerKey", "int", True, None), ("prefix", "Prefix", "text", False, 5),
        ("first_name", "FirstName", "text", True, 50), ("last_name", "LastName", "text", True, 50),
        ("birth_date", "BirthDate", "date", True, None), ("marital_status", "MaritalStatus", "text", True, 1),
        ("gender", "Gender", "text", False, 1), ("email_address", "EmailAddress", "text", True, 100),
        ("annual_income", "AnnualIncome", "int", True, None), ("total_children", "TotalChildren", "small", True, None),
        ("education_level", "EducationLevel", "text", True, 30), ("occupation", "Occupation", "text", True, 30),
        ("home_owner", "HomeOwner", "text", True, 1)]),
    "products": ("product_extracts", [
        ("product_key", "ProductKey", "int", True, None),
        ("product_subcategory_key", "ProductSubcategoryKey", "int", True, None),
        ("product_sku", "ProductSKU", "text", True, 20), ("product_name", "ProductName", "text", True, 100),
        ("model_name", "ModelName", "text", True, 100),
        ("product_description", "ProductDescription", "text", True, 500),
        ("product_color", "ProductColor", "text", False, 20), ("product_size", "ProductSize", "text", True, 5),
        ("product_style", "ProductStyle", "text", True, 5), ("product_cost", "ProductCost", "dec", True, (6, 4)),
        ("product_price", "ProductPrice", "dec", True, (8, 2))]),
    "territories": ("territory_lookup", [
        ("sales_territory_key", "SalesTerritoryKey", "int", True, None), ("region", "Region", "text", True, 50),
        ("country", "Country", "text", True, 50), ("continent", "Continent", "text", True, 20)]),
}


def _parsed(col: str, kind: str, arg) -> str:
    return {"int": lambda: _int(col), "small": lambda: _small(col), "date": lambda: _date(col),
            "dec": lambda: _dec(col, *arg)}[kind]()


def _violation(col: str, kind: str, required: bool, arg) -> str:
    if kind == "text":
        bad = f"(NOT {_missing(col)} AND length({_t(col)}) > {arg})"
    else:
        bad = f"(NOT {_missing(col)} AND {_parsed(col, kind, arg)} IS NULL)"
    return f"({_missing(col)} OR {bad})" if required else bad


def _report(feed: str) -> str:
    table, fields = _FEEDS[feed]
    headers = "[" + ", ".join(f"'{h}'" for _, h, *_ in fields) + "]"
    bad = " OR ".join(_violation(c, k, r, a) for c, _, k, r, a in fields)
    return f"""{feed}_report AS (
  SELECT a.file_name, a.arrived_at, coalesce(p.n, 0) AS rows, coalesce(p.bad, 0) AS bad_rows,
    list_sort(list_distinct(list_filter(a.header, lambda h: NOT list_contains({headers}, h)))) AS unknown_columns,
    list_sort(list_filter({headers}, lambda h: NOT list_contains(a.header, h))) AS missing_columns
  FROM file_arrivals a
  LEFT JOIN (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE {bad}) AS bad
             FROM {table} GROUP BY source_file) p ON p.source_file = a.file_name
  WHERE a.feed = '{feed}'),
{feed}_files AS (
  SELECT file_name, arrived_at FROM {feed}_report
  WHERE bad_rows = 0 AND len(unknown_columns) = 0 AND len(missing_columns) = 0)"""


def _stamps() -> str:
    return ("f.arrived_at AS loaded_at, strftime(f.arrived_at, '%Y%m%d_%H%M%S') AS batch_id, "
            "r.source_file")


def _stage(feed: str, select: str) -> str:
    table, _ = _FEEDS[feed]
    return f"""stage_{feed} AS (
  SELECT {select}, {_stamps()}
  FROM {table} r JOIN {feed}_files f ON r.source_file = f.file_name)"""


_STAGE_SALES = _stage("sales", ", ".join([
    f"{_date('r.order_date')} AS order_date", f"{_date('r.stock_date')} AS stock_date",
    f"{_t('r.order_number')} AS order_number", f"CAST({_int('r.product_key')} AS INTEGER) AS product_key",
    f"CAST({_int('r.customer_key')} AS INTEGER) AS customer_key",
    f"CAST({_int('r.territory_key')} AS INTEGER) AS territory_key",
    f"CAST({_small('r.order_line_item')} AS SMALLINT) AS order_line_item",
    f"CAST({_small('r.order_quantity')} AS SMALLINT) AS order_quantity"]))

_STAGE_RETURNS = _stage("returns", ", ".join([
    f"{_date('r.return_date')} AS return_date", f"CAST({_int('r.territory_key')} AS INTEGER) AS territory_key",
    f"CAST({_int('r.product_key')} AS INTEGER) AS product_key",
    f"CAST({_small('r.return_quantity')} AS SMALLINT) AS return_quantity"]))

_STAGE_CUSTOMERS = _stage("customers", ", ".join([
    f"CAST({_int('r.customer_key')} AS INTEGER) AS customer_key",
    f"CASE WHEN {_t('r.prefix')} <> '' THEN {_t('r.prefix')} END AS prefix",
    f"{_title('r.first_name')} AS first_name", f"{_title('r.last_name')} AS last_name",
    f"{_date('r.birth_date')} AS birth_date", "r.marital_status",
    "CASE WHEN r.gender <> '' THEN r.gender END AS gender",
    f"lower({_t('r.email_address')}) AS email_address",
    f"CAST({_int('r.annual_income')} AS INTEGER) AS annual_income",
    f"CAST({_small('r.total_children')} AS SMALLINT) AS total_children",
    "r.education_level", "r.occupation", "r.home_owner"]))

_STAGE_PRODUCTS = _stage("products", ", ".join([
    f"CAST({_int('r.product_key')} AS INTEGER) AS product_key",
    f"CAST({_int('r.product_subcategory_key')} AS INTEGER) AS product_subcategory_key",
    "r.product_sku", "r.product_name", "r.model_name", "r.product_description",
    f"CASE WHEN {_missing('r.product_color')} THEN 'N/A' ELSE r.product_color END AS product_color",
    f"CASE WHEN {_missing('r.product_size')} OR r.product_size = '0' THEN 'N/A' ELSE r.product_size END AS product_size",
    f"CASE WHEN {_missing('r.product_style')} OR r.product_style = '0' THEN 'N/A' ELSE r.product_style END AS product_style",
    f"CAST({_dec('r.product_cost', 6, 4)} AS DECIMAL(10,4)) AS product_cost",
    f"CAST({_dec('r.product_price', 8, 2)} AS DECIMAL(10,2)) AS product_price"]))

_STAGE_TERRITORIES = _stage("territories", ", ".join([
    f"CAST({_int('r.sales_territory_key')} AS INTEGER) AS sales_territory_key", "r.region", "r.country",
    "r.continent"]))

_CUSTOMER_COLS = ("customer_key, prefix, first_name, last_name, birth_date, marital_status, gender, "
                  "email_address, annual_income, total_children, education_level, occupation, home_owner")
_PRODUCT_COLS = ("product_key, product_subcategory_key, product_sku, product_name, model_name, "
                 "product_description, product_color, product_size, product_style, product_cost, product_price")


def _snapshot(name: str, stage: str, key: str, cols: str, tracked: list[str]) -> str:
    diff = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    return f"""{name}_single AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {key}, loaded_at) AS copies FROM {stage}) WHERE copies = 1),
{name}_open AS (
  SELECT *, (row_number() OVER w = 1 OR {diff}) AS opens FROM {name}_single
  WINDOW w AS (PARTITION BY {key} ORDER BY loaded_at)),
{name} AS (
  SELECT {cols}, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS valid_to
  FROM {name}_open WHERE opens)"""


def _dimension(name: str, snap: str, key: str, sk: str, cols: str) -> str:
    return f"""{name} AS (
  SELECT row_number() OVER (ORDER BY {key}, valid_from) AS {sk}, {cols},
         CAST(valid_from AS DATE) AS scd_start_date, CAST(valid_to AS DATE) AS scd_end_date,
         valid_to IS NULL AS scd_is_current,
         CAST(row_number() OVER (PARTITION BY {key} ORDER BY valid_from) AS SMALLINT) AS scd_version
  FROM {snap})"""


PRELUDE = "WITH\n" + ",\n".join([
    _report("sales"), _report("returns"), _report("customers"), _report("products"), _report("territories"),
    _STAGE_SALES, _STAGE_RETURNS, _STAGE_CUSTOMERS, _STAGE_PRODUCTS, _STAGE_TERRITORIES,
    """fact_sales AS (
  SELECT md5(concat_ws('-', coalesce(order_number, ''), coalesce(CAST(order_line_item AS VARCHAR), ''),
             coalesce(strftime(order_date, '%Y-%m-%d'), ''))) AS order_sk,
         order_date, stock_date, order_number, product_key, customer_key, territory_key, order_line_item,
         order_quantity, loaded_at, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY order_number, order_line_item, order_date
          ORDER BY loaded_at DESC, batch_id DESC, stock_date DESC, product_key DESC, customer_key DESC,
                   territory_key DESC, order_quantity DESC) AS rn FROM stage_sales) WHERE rn = 1)""",
    """returns_batches AS (
  SELECT return_date, territory_key, product_key, loaded_at, batch_id,
         CAST(sum(return_quantity) AS SMALLINT) AS return_quantity
  FROM stage_returns GROUP BY ALL)""",
    """fact_returns AS (
  SELECT md5(concat_ws('-', coalesce(strftime(return_date, '%Y-%m-%d'), ''), coalesce(CAST(territory_key AS VARCHAR), ''),
             coalesce(CAST(product_key AS VARCHAR), ''))) AS return_sk,
         return_date, territory_key, product_key, return_quantity, loaded_at, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY return_date, territory_key, product_key
          ORDER BY loaded_at DESC) AS rn FROM returns_batches) WHERE rn = 1)""",
    _snapshot("snapshot_customers", "stage_customers", "customer_key", _CUSTOMER_COLS,
              ["annual_income", "marital_status", "home_owner", "occupation"]),
    _snapshot("snapshot_products", "stage_products", "product_key", _PRODUCT_COLS,
              ["product_cost", "product_price"]),
    _dimension("dim_customer", "snapshot_customers", "customer_key", "customer_sk", _CUSTOMER_COLS),
    _dimension("dim_product", "snapshot_products", "product_key", "product_sk", _PRODUCT_COLS),
    """dim_territory AS (
  SELECT row_number() OVER (ORDER BY t.sales_territory_key) AS territory_sk, t.sales_territory_key, t.region,
         t.country, t.continent, CAST(g.latitude AS DECIMAL(8,4)) AS latitude,
         CAST(g.longitude AS DECIMAL(8,4)) AS longitude
  FROM (SELECT * FROM stage_territories WHERE loaded_at = (SELECT max(loaded_at) FROM stage_territories)) t
  LEFT JOIN territory_geo g ON CAST(g.sales_territory_key AS INTEGER) = t.sales_territory_key)""",
    """current_products AS (SELECT * FROM dim_product WHERE scd_is_current)""",
    """current_customers AS (SELECT * FROM dim_customer WHERE scd_is_current)""",
    """product_hierarchy AS (
  SELECT p.product_key, p.product_name, p.product_subcategory_key, s.subcategory_name,
         CAST(s.product_category_key AS INTEGER) AS product_category_key, c.category_name,
         p.product_cost, p.product_price
  FROM current_products p
  LEFT JOIN product_subcategories s ON CAST(s.product_subcategory_key AS INTEGER) = p.product_subcategory_key
  LEFT JOIN product_categories c ON c.product_category_key = s.product_category_key)""",
    """lines AS (
  SELECT f.*, coalesce(CAST(f.order_quantity * p.product_price AS DECIMAL(16,2)), 0) AS revenue,
         coalesce(CAST(f.order_quantity * (p.product_price - p.product_cost) AS DECIMAL(19,4)), 0) AS profit,
         CAST(year(f.order_date) * 100 + month(f.order_date) AS INTEGER) AS year_month
  FROM fact_sales f LEFT JOIN current_products p ON p.product_key = f.product_key)""",
]) + "\n"


def _q(body: str) -> str:
    return PRELUDE + body


STAGE_SALES_SQL = _q("SELECT * FROM stage_sales")
STAGE_RETURNS_SQL = _q("SELECT * FROM stage_returns")
STAGE_CUSTOMERS_SQL = _q("SELECT * FROM stage_customers")
STAGE_PRODUCTS_SQL = _q("SELECT * FROM stage_products")
SALES_FILE_CONTRACT_SQL = _q(
    "SELECT file_name, CAST(rows AS BIGINT) AS rows, CAST(bad_rows AS BIGINT) AS bad_rows, unknown_columns, "
    "missing_columns, bad_rows = 0 AND len(unknown_columns) = 0 AND len(missing_columns) = 0 AS accepted "
    "FROM sales_report")
RETURNS_FILE_CONTRACT_SQL = SALES_FILE_CONTRACT_SQL.replace("FROM sales_report", "FROM returns_report")
CUSTOMER_EXTRACT_CONTRACT_SQL = _q(
    "SELECT file_name, CAST(rows AS BIGINT) AS rows, CAST(bad_rows AS BIGINT) AS bad_rows, "
    "bad_rows = 0 AND len(unknown_columns) = 0 AND len(missing_columns) = 0 AS accepted FROM customers_report")
PRODUCT_EXTRACT_CONTRACT_SQL = CUSTOMER_EXTRACT_CONTRACT_SQL.replace("FROM customers_report", "FROM products_report")
FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
FACT_RETURNS_SQL = _q("SELECT * FROM fact_returns")
RETURNS_ROLLUP_SQL = _q(
    "SELECT return_date, territory_key, product_key, CAST(sum(return_quantity) AS SMALLINT) AS return_quantity, "
    "max(loaded_at) AS loaded_at, max(batch_id) AS batch_id FROM stage_returns GROUP BY ALL")
SNAPSHOT_CUSTOMERS_SQL = _q("SELECT * FROM snapshot_customers")
SNAPSHOT_PRODUCTS_SQL = _q("SELECT * FROM snapshot_products")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
DIM_TERRITORY_SQL = _q("SELECT * FROM dim_territory")
PRODUCT_HIERARCHY_SQL = _q("SELECT * FROM product_hierarchy")

_KPIS = """SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(29,4)) AS profit,
       count(DISTINCT order_number) AS orders,
       (SELECT CAST(coalesce(sum(return_quantity), 0) AS BIGINT) FROM {returns}) AS returned_units,
       CASE WHEN count(DISTINCT order_number) > 0 THEN
         (SELECT CAST(coalesce(sum(return_quantity), 0) AS DOUBLE) FROM {returns}) / count(DISTINCT order_number)
       END AS return_rate
FROM {lines}"""

EXECUTIVE_KPIS_SQL = _q(_KPIS.format(lines="lines", returns="fact_returns"))

MONTHLY_TREND_SQL = _q("""
, monthly AS (
  SELECT year_month, sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_number) AS orders
  FROM lines GROUP BY year_month),
months AS (
  SELECT CAST(strftime(m, '%Y%m') AS INTEGER) AS year_month
  FROM (SELECT unnest(generate_series(
          make_date(CAST(min(year_month) / 100 AS INTEGER), CAST(min(year_month) % 100 AS INTEGER), 1),
          make_date(CAST(max(year_month) / 100 AS INTEGER), CAST(max(year_month) % 100 AS INTEGER), 1),
          INTERVAL 1 MONTH)) AS m FROM monthly)),
filled AS (
  SELECT m.year_month, CAST(coalesce(revenue, 0) AS DECIMAL(26,2)) AS revenue,
         CAST(coalesce(profit, 0) AS DECIMAL(29,4)) AS profit, CAST(coalesce(orders, 0) AS BIGINT) AS orders
  FROM months m LEFT JOIN monthly USING (year_month))
SELECT year_month, revenue, profit, orders,
  CAST(revenue - coalesce(lag(revenue) OVER w, 0) AS DECIMAL(26,2)) AS mom_revenue_delta,
  orders - coalesce(lag(orders) OVER w, 0) AS mom_orders_delta,
  CASE WHEN coalesce(lag(revenue) OVER w, 0) <> 0
       THEN CAST(revenue - lag(revenue) OVER w AS DOUBLE) / CAST(lag(revenue) OVER w AS DOUBLE) END AS mom_revenue_pct
FROM filled WINDOW w AS (ORDER BY year_month)""".replace("\n, monthly", ", monthly", 1))

ORDERS_BY_CATEGORY_SQL = _q("""
SELECT h.category_name, count(DISTINCT l.order_number) AS orders,
       CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(26,2)) AS revenue
FROM lines l LEFT JOIN product_hierarchy h USING (product_key) GROUP BY h.category_name""")

REGIONAL_PERFORMANCE_SQL = _q("""
, tl AS (SELECT l.*, t.continent, t.country FROM lines l
         LEFT JOIN dim_territory t ON t.sales_territory_key = l.territory_key)
SELECT 'country' AS level, continent, country, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(29,4)) AS profit, count(DISTINCT order_number) AS orders
FROM tl WHERE continent IS NOT NULL GROUP BY continent, country
UNION ALL
SELECT 'continent', continent, NULL, CAST(sum(revenue) AS DECIMAL(26,2)), CAST(sum(profit) AS DECIMAL(29,4)),
       count(DISTINCT order_number)
FROM tl WHERE continent IS NOT NULL GROUP BY continent
UNION ALL
SELECT 'total', NULL, NULL, CAST(coalesce(sum(revenue), 0) AS DECIMAL(26,2)),
       CAST(coalesce(sum(profit), 0) AS DECIMAL(29,4)), count(DISTINCT order_number) FROM tl""".replace(
    "\n, tl", ", tl", 1))

CUSTOMER_TREND_SQL = _q("""
SELECT year_month, count(DISTINCT customer_key) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue,
       CASE WHEN count(DISTINCT customer_key) > 0
            THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT customer_key) END AS revenue_per_customer
FROM lines GROUP BY year_month""")

TOP_CUSTOMERS_SQL = _q("""
, per AS (SELECT customer_key, CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue,
                 count(DISTINCT order_number) AS orders
          FROM lines WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.customer_key) AS INTEGER) AS rank, p.customer_key,
       CASE WHEN c.customer_key IS NOT NULL THEN concat_ws(' ', c.prefix, c.first_name, c.last_name) END AS full_name,
       p.revenue, p.orders
FROM per p LEFT JOIN current_customers c USING (customer_key)
ORDER BY p.revenue DESC, p.customer_key LIMIT 100""".replace("\n, per", ", per", 1))

SALES_VS_RETURNS_SQL = _q("""
, s AS (SELECT year_month, product_key, count(DISTINCT order_number) AS orders,
               sum(order_quantity) AS units_sold FROM lines GROUP BY ALL),
r AS (SELECT CAST(year(return_date) * 100 + month(return_date) AS INTEGER) AS year_month, product_key,
             sum(return_quantity) AS returned_units FROM fact_returns GROUP BY ALL)
SELECT coalesce(s.year_month, r.year_month) AS year_month, coalesce(s.product_key, r.product_key) AS product_key,
       CAST(coalesce(s.orders, 0) AS BIGINT) AS orders, CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(r.returned_units, 0) AS BIGINT) AS returned_units,
       CASE WHEN coalesce(s.orders, 0) > 0 THEN CAST(coalesce(r.returned_units, 0) AS DOUBLE) / s.orders END
         AS return_rate
FROM s FULL OUTER JOIN r ON s.year_month = r.year_month AND s.product_key IS NOT DISTINCT FROM r.product_key""".replace(
    "\n, s AS", ", s AS", 1))

ROLE_KPIS_SQL = _q("""
, scopes AS (SELECT DISTINCT role_name, scope_level, scope_value FROM role_scopes),
seen AS (SELECT DISTINCT s.role_name, t.sales_territory_key AS territory_key FROM scopes s JOIN dim_territory t
         ON (s.scope_level = 'continent' AND t.continent = s.scope_value)
         OR (s.scope_level = 'country' AND t.country = s.scope_value)),
sales AS (SELECT role_name, sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_number) AS orders
          FROM lines JOIN seen USING (territory_key) GROUP BY role_name),
rets AS (SELECT role_name, sum(return_quantity) AS returned_units
         FROM fact_returns JOIN seen USING (territory_key) GROUP BY role_name)
SELECT r.role_name, CAST(coalesce(revenue, 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(profit, 0) AS DECIMAL(29,4)) AS profit, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(returned_units, 0) AS BIGINT) AS returned_units,
       CASE WHEN coalesce(orders, 0) > 0 THEN CAST(coalesce(returned_units, 0) AS DOUBLE) / orders END AS return_rate
FROM (SELECT DISTINCT role_name FROM role_scopes) r LEFT JOIN sales USING (role_name)
LEFT JOIN rets USING (role_name)""".replace("\n, scopes", ", scopes", 1))

SLICED_KPIS_SQL = _q(""", keep_t AS (SELECT sales_territory_key AS territory_key FROM dim_territory WHERE continent = 'Europe'),
keep_p AS (SELECT product_key FROM product_hierarchy WHERE category_name = 'Camping'),
sl AS (SELECT * FROM lines WHERE territory_key IN (SELECT territory_key FROM keep_t)
       AND product_key IN (SELECT product_key FROM keep_p)),
sr AS (SELECT * FROM fact_returns WHERE territory_key IN (SELECT territory_key FROM keep_t)
       AND product_key IN (SELECT product_key FROM keep_p))
""" + _KPIS.format(lines="sl", returns="sr"))

TERRITORY_MAP_SQL = _q("""
SELECT t.sales_territory_key, t.region, t.country, t.continent, t.latitude, t.longitude,
       CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(26,2)) AS revenue, count(DISTINCT l.order_number) AS orders
FROM dim_territory t LEFT JOIN lines l ON l.territory_key = t.sales_territory_key
GROUP BY ALL""")

CHECK_GRAIN_SQL = _q("""
SELECT order_number, order_line_item, order_date, count(*) AS row_count FROM stage_sales
GROUP BY ALL HAVING count(*) > 1""")

LATE_SALES_SQL = _q("""
SELECT order_sk, order_date, loaded_at, batch_id, CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER) AS days_late
FROM fact_sales WHERE CAST(loaded_at AS DATE) - order_date > 30""")

CHECK_CURRENT_KEYS_SQL = _q("""
SELECT order_sk, 'customer' AS dimension, customer_key AS key_value FROM fact_sales
WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM current_customers)
UNION ALL
SELECT order_sk, 'product', product_key FROM fact_sales
WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM current_products)""")

CUSTOMER_HISTORY_REPORT_SQL = _q("""
SELECT customer_key, count(*) AS versions,
       count(*) FILTER (WHERE changed) AS income_changes, min(scd_start_date) AS first_seen,
       max(CASE WHEN scd_is_current THEN CASE WHEN annual_income < 50000 THEN 'Low'
                WHEN annual_income < 100000 THEN 'Average' WHEN annual_income IS NOT NULL THEN 'High' END END)
         AS current_income_level
FROM (SELECT *, scd_version > 1 AND annual_income IS DISTINCT FROM lag(annual_income) OVER
        (PARTITION BY customer_key ORDER BY scd_version) AS changed FROM dim_customer)
GROUP BY customer_key""")


ORACLE_SQL = {
    "stage_sales": STAGE_SALES_SQL,
    "stage_returns": STAGE_RETURNS_SQL,
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_products": STAGE_PRODUCTS_SQL,
    "sales_file_contract": SALES_FILE_CONTRACT_SQL,
    "returns_file_contract": RETURNS_FILE_CONTRACT_SQL,
    "customer_extract_contract": CUSTOMER_EXTRACT_CONTRACT_SQL,
    "product_extract_contract": PRODUCT_EXTRACT_CONTRACT_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_returns": FACT_RETURNS_SQL,
    "returns_rollup": RETURNS_ROLLUP_SQL,
    "snapshot_customers": SNAPSHOT_CUSTOMERS_SQL,
    "snapshot_products": SNAPSHOT_PRODUCTS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_territory": DIM_TERRITORY_SQL,
    "product_hierarchy": PRODUCT_HIERARCHY_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "orders_by_category": ORDERS_BY_CATEGORY_SQL,
    "regional_performance": REGIONAL_PERFORMANCE_SQL,
    "customer_trend": CUSTOMER_TREND_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "sales_vs_returns": SALES_VS_RETURNS_SQL,
    "role_kpis": ROLE_KPIS_SQL,
    "sliced_kpis": SLICED_KPIS_SQL,
    "territory_map": TERRITORY_MAP_SQL,
    "check_grain": CHECK_GRAIN_SQL,
    "late_sales": LATE_SALES_SQL,
    "check_current_keys": CHECK_CURRENT_KEYS_SQL,
    "customer_history_report": CUSTOMER_HISTORY_REPORT_SQL,
}


YOY_COMPARISON_SQL = _q("""
, m AS (SELECT year_month, sum(revenue) AS revenue, sum(profit) AS profit FROM lines GROUP BY year_month)
SELECT a.year_month, CAST(a.revenue AS DECIMAL(26,2)) AS revenue, CAST(a.profit AS DECIMAL(29,4)) AS profit,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(26,2)) AS prior_revenue,
       CAST(coalesce(b.profit, 0) AS DECIMAL(29,4)) AS prior_profit,
       CAST(a.revenue - coalesce(b.revenue, 0) AS DECIMAL(26,2)) AS revenue_delta,
       CAST(a.profit - coalesce(b.profit, 0) AS DECIMAL(29,4)) AS profit_delta,
       CASE WHEN coalesce(b.revenue, 0) <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END
         AS revenue_pct
FROM m a LEFT JOIN m b ON b.year_month = a.year_month - 100""".replace("\n, m AS", ", m AS", 1))

YTD_TOTALS_SQL = _q("""
, months AS (SELECT DISTINCT year_month FROM lines)
SELECT m.year_month, CAST(sum(l.revenue) AS DECIMAL(26,2)) AS ytd_revenue,
       CAST(sum(l.profit) AS DECIMAL(29,4)) AS ytd_profit, count(DISTINCT l.order_number) AS ytd_orders
FROM months m JOIN lines l ON l.year_month / 100 = m.year_month / 100 AND l.year_month <= m.year_month
  AND CAST(l.year_month / 100 AS INTEGER) = CAST(m.year_month / 100 AS INTEGER)
GROUP BY m.year_month""".replace("\n, months", ", months", 1).replace(
    "l.year_month / 100 = m.year_month / 100 AND ", ""))

CUSTOMER_SEGMENTS_SQL = _q("""
, cl AS (SELECT l.order_number, l.revenue, c.occupation,
                CASE WHEN c.annual_income < 50000 THEN 'Low' WHEN c.annual_income < 100000 THEN 'Average'
                     WHEN c.annual_income IS NOT NULL THEN 'High' END AS income_level
         FROM lines l LEFT JOIN current_customers c USING (customer_key))
SELECT 'income_level' AS segment_type, income_level AS segment, count(DISTINCT order_number) AS orders,
       CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM cl GROUP BY income_level
UNION ALL
SELECT 'occupation', occupation, count(DISTINCT order_number), CAST(sum(revenue) AS DECIMAL(26,2))
FROM cl GROUP BY occupation""".replace("\n, cl AS", ", cl AS", 1))

RETURN_LOSSES_SQL = _q("""
SELECT r.territory_key, h.category_name, CAST(sum(r.return_quantity) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(CAST(r.return_quantity * h.product_price AS DECIMAL(16,2))), 0) AS DECIMAL(26,2))
         AS lost_revenue
FROM fact_returns r LEFT JOIN product_hierarchy h USING (product_key) GROUP BY ALL""")

_PER_PRODUCT = """, s AS (SELECT product_key, count(DISTINCT order_number) AS orders,
                  CAST(sum(revenue) AS DECIMAL(26,2)) AS revenue FROM lines GROUP BY product_key),
r AS (SELECT product_key, sum(return_quantity) AS returned_units FROM fact_returns GROUP BY product_key),
per AS (SELECT s.*, CAST(coalesce(r.returned_units, 0) AS BIGINT) AS returned_units,
               CAST(coalesce(r.returned_units, 0) AS DOUBLE) / s.orders AS return_rate
        FROM s LEFT JOIN r USING (product_key))
"""

HIGH_RETURN_PRODUCTS_SQL = _q(_PER_PRODUCT + """
SELECT per.product_key, p.product_name, per.orders, per.returned_units, per.return_rate
FROM per LEFT JOIN current_products p USING (product_key)
WHERE per.orders > 0 AND per.return_rate > 0.05""")

TOP_PRODUCTS_SQL = _q(_PER_PRODUCT + """
SELECT CAST(row_number() OVER (ORDER BY per.revenue DESC, per.product_key) AS INTEGER) AS rank, per.product_key,
       p.product_name, per.orders, per.revenue, per.return_rate
FROM per LEFT JOIN current_products p USING (product_key)
ORDER BY per.revenue DESC, per.product_key LIMIT 10""")

PRODUCT_VS_TARGET_SQL = _q("""
, m AS (SELECT date_trunc('month', order_date) AS target_month, count(DISTINCT order_number) AS orders,
               sum(revenue) AS revenue, sum(profit) AS profit FROM lines WHERE product_key = 200 GROUP BY 1),
t AS (SELECT DISTINCT target_month, target_orders, target_revenue FROM sales_targets WHERE product_key = 200)
SELECT CAST(coalesce(m.target_month, t.target_month) AS DATE) AS target_month,
       CAST(coalesce(m.orders, 0) AS BIGINT) AS orders, CAST(coalesce(m.revenue, 0) AS DECIMAL(26,2)) AS revenue,
       CAST(coalesce(m.profit, 0) AS DECIMAL(29,4)) AS profit, t.target_orders,
       CAST(t.target_revenue AS DECIMAL(14,2)) AS target_revenue,
       coalesce(m.orders, 0) - t.target_orders AS orders_gap,
       CAST(coalesce(m.revenue, 0) - t.target_revenue AS DECIMAL(27,2)) AS revenue_gap
FROM m FULL OUTER JOIN t ON CAST(m.target_month AS DATE) = t.target_month""".replace("\n, m AS", ", m AS", 1))

TERRITORY_GROWTH_SQL = _q("""
, y AS (SELECT territory_key, year(order_date) AS year, sum(revenue) AS revenue FROM lines GROUP BY ALL),
cand AS (SELECT territory_key, year FROM y UNION SELECT territory_key, year + 1 FROM y),
g AS (SELECT c.territory_key, CAST(c.year AS INTEGER) AS year, CAST(coalesce(a.revenue, 0) AS DECIMAL(26,2)) AS revenue,
             CAST(coalesce(b.revenue, 0) AS DECIMAL(26,2)) AS prior_revenue
      FROM cand c LEFT JOIN y a ON a.territory_key = c.territory_key AND a.year = c.year
      LEFT JOIN y b ON b.territory_key = c.territory_key AND b.year = c.year - 1
      WHERE c.year IN (SELECT year FROM y))
SELECT territory_key, year, revenue, prior_revenue, CAST(revenue - prior_revenue AS DECIMAL(26,2)) AS growth,
       CASE WHEN prior_revenue <> 0 THEN CAST(revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END
         AS growth_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY revenue - prior_revenue DESC) AS INTEGER) AS growth_rank
FROM g""".replace("\n, y AS", ", y AS", 1))

WHAT_IF_PROFIT_SQL = _q("""
, tot AS (SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit FROM lines),
adj AS (SELECT CAST(a AS DECIMAL(4,2)) AS adjustment FROM (VALUES (-0.10), (-0.05), (0), (0.05), (0.10)) v(a))
SELECT adjustment, CAST(profit * (1 + adjustment) AS DECIMAL(38,6)) AS scaled_profit,
       CAST(profit + adjustment * revenue AS DECIMAL(38,6)) AS repriced_profit
FROM adj, tot""".replace("\n, tot", ", tot", 1))

HISTORICAL_MARGIN_SQL = _q("""
, j AS (SELECT f.order_sk, f.order_quantity, v.scd_version, v.product_price, v.product_cost FROM fact_sales f
        LEFT JOIN dim_product v ON v.product_key = f.product_key
         AND (v.scd_version = 1 OR f.order_date >= v.scd_start_date)
         AND (v.scd_end_date IS NULL OR f.order_date < v.scd_end_date))
SELECT order_sk, scd_version, product_price, product_cost,
       CAST(order_quantity * product_price AS DECIMAL(16,2)) AS revenue,
       CAST(order_quantity * (product_price - product_cost) AS DECIMAL(19,4)) AS profit FROM j""".replace(
    "\n, j AS", ", j AS", 1))

CHECK_UNIQUE_SQL = _q("""
SELECT 'customers' AS feed, source_file, customer_key AS key_value, count(*) AS occurrences FROM stage_customers
WHERE customer_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'products', source_file, product_key, count(*) FROM stage_products
WHERE product_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1""")

RECONCILE_COUNTS_SQL = _q("""
, b AS (SELECT strftime(arrived_at, '%Y%m%d_%H%M%S') AS batch_id, sum(rows) AS source_rows,
               sum(CASE WHEN bad_rows = 0 AND len(unknown_columns) = 0 AND len(missing_columns) = 0 THEN rows ELSE 0 END)
                 AS landed_rows
        FROM sales_report GROUP BY 1),
k AS (SELECT min(batch_id) AS batch_id FROM stage_sales GROUP BY order_number, order_line_item, order_date)
SELECT b.batch_id, CAST(source_rows AS BIGINT) AS source_rows, CAST(landed_rows AS BIGINT) AS landed_rows,
       CAST(source_rows - landed_rows AS BIGINT) AS rejected_rows,
       (SELECT count(*) FROM k WHERE k.batch_id <= b.batch_id) AS fact_rows_after
FROM b""".replace("\n, b AS", ", b AS", 1))

SCHEMA_DRIFT_REPORT_SQL = _q("""
, expected AS (SELECT * FROM (VALUES
  ('sales', ['OrderDate', 'StockDate', 'OrderNumber', 'ProductKey', 'CustomerKey', 'TerritoryKey', 'OrderLineItem',
             'OrderQuantity']),
  ('returns', ['ReturnDate', 'TerritoryKey', 'ProductKey', 'ReturnQuantity']),
  ('customers', ['CustomerKey', 'Prefix', 'FirstName', 'LastName', 'BirthDate', 'MaritalStatus', 'Gender',
                 'EmailAddress', 'AnnualIncome', 'TotalChildren', 'EducationLevel', 'Occupation', 'HomeOwner']),
  ('products', ['ProductKey', 'ProductSubcategoryKey', 'ProductSKU', 'ProductName', 'ModelName',
                'ProductDescription', 'ProductColor', 'ProductSize', 'ProductStyle', 'ProductCost', 'ProductPrice']),
  ('territories', ['SalesTerritoryKey', 'Region', 'Country', 'Continent'])) v(feed, fields)),
d AS (SELECT a.file_name, a.feed,
        list_sort(list_distinct(list_filter(a.header, lambda h: NOT list_contains(e.fields, h)))) AS unknown_columns,
        list_sort(list_filter(e.fields, lambda h: NOT list_contains(a.header, h))) AS missing_columns
      FROM file_arrivals a JOIN expected e USING (feed))
SELECT file_name, feed, unknown_columns, missing_columns, false AS reject_lands, len(missing_columns) = 0 AS drop_lands
FROM d WHERE len(unknown_columns) > 0 OR len(missing_columns) > 0""".replace("\n, expected", ", expected", 1))

SCD1_CORRECTIONS_SQL = _q("""
, latest AS (SELECT * FROM stage_customers WHERE loaded_at = (SELECT max(loaded_at) FROM stage_customers)),
single AS (SELECT * FROM latest WHERE customer_key IN
           (SELECT customer_key FROM latest GROUP BY customer_key HAVING count(*) = 1))
SELECT d.customer_sk, d.customer_key,
  CASE WHEN s.customer_key IS NOT NULL THEN s.prefix ELSE d.prefix END AS prefix,
  CASE WHEN s.customer_key IS NOT NULL THEN s.first_name ELSE d.first_name END AS first_name,
  CASE WHEN s.customer_key IS NOT NULL THEN s.last_name ELSE d.last_name END AS last_name,
  CASE WHEN s.customer_key IS NOT NULL THEN s.birth_date ELSE d.birth_date END AS birth_date,
  d.marital_status,
  CASE WHEN s.customer_key IS NOT NULL THEN s.gender ELSE d.gender END AS gender,
  CASE WHEN s.customer_key IS NOT NULL THEN s.email_address ELSE d.email_address END AS email_address,
  d.annual_income,
  CASE WHEN s.customer_key IS NOT NULL THEN s.total_children ELSE d.total_children END AS total_children,
  CASE WHEN s.customer_key IS NOT NULL THEN s.education_level ELSE d.education_level END AS education_level,
  d.occupation, d.home_owner, d.scd_start_date, d.scd_end_date, d.scd_is_current, d.scd_version
FROM dim_customer d LEFT JOIN single s USING (customer_key)""".replace("\n, latest", ", latest", 1))

APPROX_MONTHLY_CUSTOMERS_EXACT_SQL = _q("""
SELECT year_month, count(DISTINCT customer_key) AS exact_customers FROM lines GROUP BY year_month""")

ORACLE_SQL.update({
    "yoy_comparison": YOY_COMPARISON_SQL,
    "ytd_totals": YTD_TOTALS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "return_losses": RETURN_LOSSES_SQL,
    "high_return_products": HIGH_RETURN_PRODUCTS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_vs_target": PRODUCT_VS_TARGET_SQL,
    "territory_growth": TERRITORY_GROWTH_SQL,
    "what_if_profit": WHAT_IF_PROFIT_SQL,
    "historical_margin": HISTORICAL_MARGIN_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "scd1_corrections": SCD1_CORRECTIONS_SQL,
})


_CALENDAR = """, bounds AS (SELECT make_date(year(min(order_date)), 1, 1) AS s,
                  make_date(year(max(order_date)) + 1, 1, 1) AS e FROM stage_sales),
days AS (SELECT CAST(unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
dim_calendar AS (
  SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(date) AS SMALLINT) AS year,
         CAST(quarter(date) AS SMALLINT) AS quarter_number, 'Q' || quarter(date) AS quarter_name,
         CAST(month(date) AS SMALLINT) AS month_number, strftime(date, '%B') AS month_name,
         strftime(date, '%b') AS month_short, CAST(weekofyear(date) AS SMALLINT) AS week_number,
         CAST(isodow(date) AS SMALLINT) AS day_of_week, strftime(date, '%A') AS day_name,
         strftime(date, '%a') AS day_short, isodow(date) >= 6 AS is_weekend, isodow(date) < 6 AS is_weekday,
         strftime(date, '%b %Y') AS month_year, CAST(strftime(date, '%Y%m') AS INTEGER) AS year_month
  FROM days)
"""

DIM_CALENDAR_SQL = _q(_CALENDAR + "SELECT * FROM dim_calendar")

_NOT_NULL = [("fact_sales", ["order_sk", "territory_key", "order_date"]),
             ("fact_returns", ["return_sk", "territory_key", "return_date"]),
             ("dim_customer", ["customer_sk", "customer_key"]), ("dim_product", ["product_sk", "product_key"]),
             ("dim_territory", ["territory_sk", "sales_territory_key"]), ("dim_calendar", ["date", "date_key"])]

CHECK_NOT_NULL_SQL = _q(_CALENDAR + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _NOT_NULL for c in cols))

_RELATIONSHIPS = [("fact_sales", "territory_key", "dim_territory", "sales_territory_key"),
                  ("fact_sales", "order_date", "dim_calendar", "date"),
                  ("fact_returns", "territory_key", "dim_territory", "sales_territory_key"),
                  ("fact_returns", "return_date", "dim_calendar", "date"),
                  ("fact_returns", "product_key", "dim_product", "product_key"),
                  ("dim_product", "product_subcategory_key", "product_subcategories", "product_subcategory_key"),
                  ("product_subcategories", "product_category_key", "product_categories", "product_category_key")]


def _orphans(ct, cc, pt, pc):
    return (f"SELECT '{ct}.{cc} -> {pt}.{pc}' AS relationship, CAST({cc} AS VARCHAR) AS child_value, "
            f"count(*) AS child_rows FROM {ct} WHERE {cc} IS NOT NULL "
            f"AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}")


CHECK_RELATIONSHIPS_SQL = _q(_CALENDAR + "\nUNION ALL\n".join(_orphans(*r) for r in _RELATIONSHIPS))

_UNIQUE = [("fact_sales", "order_sk"), ("fact_returns", "return_sk"), ("dim_customer", "customer_sk"),
           ("dim_product", "product_sk"), ("dim_territory", "territory_sk"),
           ("dim_territory", "sales_territory_key"), ("dim_calendar", "date"), ("dim_calendar", "date_key")]

_SUITE = (
    [f"SELECT 'unique:{t}.{c}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM "
     f"(SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)" for t, c in _UNIQUE]
    + [f"SELECT 'not_null:{t}.{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}" for t, cols in _NOT_NULL
       for c in cols]
    + [f"SELECT 'relationships:{ct}.{cc}', CAST(coalesce(sum(child_rows), 0) AS BIGINT) FROM ({_orphans(ct, cc, pt, pc)})"
       for ct, cc, pt, pc in _RELATIONSHIPS]
    + ["SELECT 'grain:fact_sales', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM fact_sales "
       "GROUP BY order_number, order_line_item, order_date HAVING count(*) > 1)",
       "SELECT 'current_keys:fact_sales', count(*) FROM (" + CHECK_CURRENT_KEYS_SQL[len(PRELUDE):] + ")"])

CHECK_SUITE_SQL = _q(_CALENDAR + ", suite AS (" + "\nUNION ALL\n".join(_SUITE) + ")\n"
                     "SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
                     "FROM suite")

ORACLE_SQL.update({
    "dim_calendar": DIM_CALENDAR_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_suite": CHECK_SUITE_SQL,
})
