"""Reference SQL (DuckDB dialect) for the history jobs, over the raw
``inventario`` table. Each constant states what one job returns; the tests
run it in DuckDB and compare it with the Spark job row for row."""

# Money (CostStock) is summed in decimal, as the library does, so totals are exact.
TYPED_HISTORY = """
typed as (
  select id,
         case when regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              then cast(try_strptime(fecha, '%Y-%m-%d') as date) end as fecha,
         CompanyId, InventLocationId, ProductId, ProductName_es, LabelId,
         coalesce(Stock, 0) as Stock, CostStock, created_at
  from inventario
),
h as (select * from typed where fecha is not null),
f as (
  select * from h
  where CompanyId is not null and InventLocationId is not null
    and (Stock < 0 or (Stock = 0 and coalesce(CostStock < 0, false)))
),
cells as (
  select CompanyId, ProductId, ProductName_es,
         case when LabelId is null or LabelId = '' then 'SIN_PALLET' else LabelId end as LabelId,
         InventLocationId, fecha,
         arg_min(Stock, id) as stock_first, sum(Stock) as stock_sum, count(*) as rows
  from f
  where ProductName_es is not null
  group by all
),
keys as (
  select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId,
         max(case when fecha = (select max(fecha) from cells) then stock_first end) as last_day_stock
  from cells group by all
)
"""

HISTORY_KPIS = "with " + TYPED_HISTORY + """
select count(*) as total_rows,
       count(*) filter (where fecha = (select max(fecha) from h)) as rows_last_day,
       count(distinct fecha) as dates, min(fecha) as first_date, max(fecha) as last_date,
       abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) filter (where fecha = (select max(fecha) from h) and CostStock < 0) as double), 0))
         as cost_abs_last_day,
       count(*) filter (where fecha = (select max(fecha) from h) and Stock = 0 and CostStock < 0)
         as zero_stock_neg_cost_rows,
       count(*) filter (where fecha = (select max(fecha) from h) and Stock < 0 and CostStock < 0)
         as neg_stock_neg_cost_rows,
       count(distinct ProductId) filter (where fecha = (select max(fecha) from h)) as products_last_day,
       count(distinct ProductId) filter (where fecha = (select max(fecha) from h) and Stock < 0)
         as products_negative_last_day
from h
"""

ZONE_COST_SUMMARY = "with " + TYPED_HISTORY + """
select CompanyId, cast(sum(cast(CostStock as decimal(38,4))) as double) as cost_sum, count(distinct ProductId) as products,
       count(distinct InventLocationId) as warehouses, sum(Stock) as stock_sum,
       abs(cast(sum(cast(CostStock as decimal(38,4))) as double)) as cost_abs, abs(sum(Stock)) as stock_abs
from h where fecha = (select max(fecha) from h) and CostStock < 0 and CompanyId is not null
group by CompanyId
"""

ZONE_DETAIL = "with " + TYPED_HISTORY + """
select CompanyId, abs(cast(sum(cast(CostStock as decimal(38,4))) as double)) as cost_abs, count(distinct ProductId) as products,
       count(distinct InventLocationId) as warehouses,
       count(distinct LabelId) filter (where LabelId <> '' and LabelId <> 'SIN_PALLET') as pallets
from h where fecha = (select max(fecha) from h) and CostStock < 0 and CompanyId is not null
group by CompanyId
"""

WAREHOUSE_DETAIL = "with " + TYPED_HISTORY + """
select InventLocationId, min(CompanyId) as CompanyId, abs(cast(sum(cast(CostStock as decimal(38,4))) as double)) as cost_abs,
       abs(sum(Stock)) as stock_abs, count(distinct ProductId) as products,
       count(distinct LabelId) filter (where LabelId <> '' and LabelId <> 'SIN_PALLET') as pallets
from h where fecha = (select max(fecha) from h) and CostStock < 0 and InventLocationId is not null
group by InventLocationId
"""

HISTORY_FILTERED = "with " + TYPED_HISTORY + "select * from f"

TOP_ZONES_BY_COST = "with " + TYPED_HISTORY + """
select cast(row_number() over (order by cost_abs desc, CompanyId) as int) as rank, CompanyId, cost_abs
from (select CompanyId, abs(cast(sum(cast(CostStock as decimal(38,4))) as double)) as cost_abs from f
      where fecha = (select max(fecha) from f) and CostStock < 0 group by CompanyId)
qualify rank <= 10
"""

WAREHOUSE_COMPARISON = "with " + TYPED_HISTORY + """
select InventLocationId, sum(Stock) as stock_sum, coalesce(cast(sum(cast(CostStock as decimal(38,4))) as double), 0) as cost_sum,
       count(distinct ProductId) as products, abs(sum(Stock)) as stock_abs,
       abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) as double), 0)) as cost_abs
from f where fecha = (select max(fecha) from f) group by InventLocationId
"""

FILTERED_KPIS = "with " + TYPED_HISTORY + """
select (select max(fecha) from f) as last_date,
       abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) filter (where CostStock < 0) as double), 0)) as cost_abs,
       count(distinct ProductId) as products,
       coalesce(abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) filter (where CostStock < 0) as double), 0))
                / nullif(count(distinct ProductId), 0), 0) as cost_per_product,
       count(distinct InventLocationId) as warehouses, count(distinct CompanyId) as zones
from f where fecha = (select max(fecha) from f)
"""

HISTORY_EVOLUTION = "with " + TYPED_HISTORY + """
select fecha, sum(Stock) as stock_sum, abs(sum(Stock)) as stock_abs from f group by fecha
"""

ZONE_DISTRIBUTION = "with " + TYPED_HISTORY + """
select CompanyId, abs(sum(Stock)) as stock_abs from f where fecha = (select max(fecha) from f)
group by CompanyId having abs(sum(Stock)) > 0
"""

TOP_WAREHOUSES_BY_STOCK = "with " + TYPED_HISTORY + """
select cast(row_number() over (order by stock_abs desc, InventLocationId) as int) as rank,
       InventLocationId, stock_abs
from (select InventLocationId, abs(sum(Stock)) as stock_abs from f
      where fecha = (select max(fecha) from f) group by InventLocationId)
qualify rank <= 10
"""

PRODUCTS_ACTIVE_SEMI = "with " + TYPED_HISTORY + """
select id, fecha, ProductId, LabelId, InventLocationId, Stock from f
where ProductId in (select ProductId from f where fecha = (select max(fecha) from f))
"""

FILTER_OPTIONS = "with " + TYPED_HISTORY + """
select distinct 'zone' as kind, CompanyId as value from h where CompanyId is not null
union select distinct 'warehouse', InventLocationId from h
  where CompanyId is not null and InventLocationId is not null
union select distinct 'date', strftime(fecha, '%Y-%m-%d') from h
"""

HISTORY_PIVOT_LONG = "with " + TYPED_HISTORY + """
select *, ProductId || '_' || LabelId as clave from cells
"""

ACTIVE_PIVOT_ROWS = "with " + TYPED_HISTORY + """
select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId, stock_first as last_day_stock
from cells where fecha = (select max(fecha) from cells) and stock_first <> 0
"""

PIVOT_ROW_TOTALS = "with " + TYPED_HISTORY + """
select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId,
       sum(stock_first) as Total_Historico, count(*) as dates
from cells group by all
"""

CELL_BANDS = "with " + TYPED_HISTORY + """
select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId, fecha,
       case when stock_first >= 0 then 'none' when abs(stock_first) <= 10 then 'low'
            when abs(stock_first) <= 50 then 'moderate' when abs(stock_first) <= 100 then 'grave'
            else 'critical' end as band,
       case when stock_first < 0 then least(abs(stock_first) / 100.0, 1.0) else 0.0 end as intensity,
       case when stock_first < 0 then 0.3 + 0.5 * least(abs(stock_first) / 100.0, 1.0) end as alpha
from cells
"""

CRITICAL_ROWS = "with " + TYPED_HISTORY + """
select *, coalesce(last_day_stock < -100, false) as is_critical from keys
"""

PIVOT_COUNTS = "with " + TYPED_HISTORY + """
select count(*) as pivot_rows, count(*) filter (where LabelId = 'SIN_PALLET') as without_pallet,
       count(*) filter (where last_day_stock < -100) as critical
from keys
"""

PIVOT_PAGE = "with " + TYPED_HISTORY + """
select cast(row_number() over (order by last_day_stock asc nulls last, ProductId, ProductName_es,
                                        InventLocationId, LabelId, CompanyId) as int) as position, *
from (select * from keys order by CompanyId, ProductId, ProductName_es, LabelId, InventLocationId limit 500)
"""

FILTERED_OVERVIEW = "with " + TYPED_HISTORY + """
select (select coalesce(sum(Stock), 0) from f where fecha = (select max(fecha) from f)) as stock_last_day,
       (select abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) as double), 0)) from f
         where fecha = (select max(fecha) from f) and CostStock < 0) as cost_abs_last_day,
       (select count(*) from keys) as pivot_rows,
       count(distinct ProductId) as products, count(distinct InventLocationId) as warehouses,
       count(distinct CompanyId) as zones, min(fecha) as first_date, max(fecha) as last_date,
       count(distinct fecha) as dates
from cells
"""

HEATMAP_MATRIX = "with " + TYPED_HISTORY + """,
chosen as (select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId from keys
           order by CompanyId, ProductId, ProductName_es, LabelId, InventLocationId limit 30),
days as (select distinct fecha from cells)
select k.*, d.fecha, coalesce(c.stock_first, 0) as value
from chosen k cross join days d
left join cells c using (CompanyId, ProductId, ProductName_es, LabelId, InventLocationId, fecha)
"""

PALLET_SERIES = "with " + TYPED_HISTORY + """,
chosen as (select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId from keys
           order by CompanyId, ProductId, ProductName_es, LabelId, InventLocationId limit 10)
select ProductId || '_' || LabelId as clave, CompanyId, ProductName_es, InventLocationId, fecha,
       stock_first as value
from cells join chosen using (CompanyId, ProductId, ProductName_es, LabelId, InventLocationId)
where stock_first <> 0
"""

ZONE_TREND = "with " + TYPED_HISTORY + """
select CompanyId, fecha, abs(coalesce(cast(sum(cast(CostStock as decimal(38,4))) filter (where CostStock < 0) as double), 0)) as cost_abs,
       count(distinct ProductId) filter (where Stock < 0) as negative_products
from f group by CompanyId, fecha
"""

PIVOT_PAGE_TRUE_TOP = "with " + TYPED_HISTORY + """
select cast(row_number() over (order by last_day_stock asc nulls last, ProductId, ProductName_es,
                                        InventLocationId, LabelId, CompanyId) as int) as position, *
from (select * from keys order by last_day_stock asc nulls last, ProductId, ProductName_es,
                                  InventLocationId, LabelId, CompanyId limit 500)
"""

HISTORY_VIEW_STATS = "with " + TYPED_HISTORY + """
select (select coalesce(sum(stock_first), 0) from cells) as total,
       (select count(*) from cells where fecha = (select max(fecha) from cells)) as keys_in_view,
       (select avg(m) from (select avg(stock_first) as m from cells group by fecha)) as mean_per_cell,
       (select count(distinct fecha) from cells) as dates
"""

SHORTAGE_SPELLS = "with " + TYPED_HISTORY + """,
calendar as (select fecha, lag(fecha) over (order by fecha) as load_before from (select distinct fecha from h)),
days as (
  select ProductId, case when LabelId is null or LabelId = '' then 'SIN_PALLET' else LabelId end as LabelId,
         InventLocationId, fecha, min(Stock) as lowest
  from h where Stock < 0 and InventLocationId is not null group by all
),
starts as (
  select d.*, case when lag(d.fecha) over line is distinct from c.load_before or c.load_before is null
                   then 1 else 0 end as fresh
  from days d join calendar c using (fecha)
  window line as (partition by ProductId, LabelId, InventLocationId order by d.fecha)
),
numbered as (
  select *, sum(fresh) over (partition by ProductId, LabelId, InventLocationId order by fecha) as spell from starts
)
select ProductId, LabelId, InventLocationId, spell, min(fecha) as start_date, max(fecha) as end_date,
       count(*) as dates, max(fecha) - min(fecha) + 1 as days, min(lowest) as worst_stock,
       max(fecha) = (select max(fecha) from h) as is_open
from numbered group by all
"""

HISTORY_TABLE_ORDERS = "with " + TYPED_HISTORY + """
select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId, last_day_stock,
       coalesce(last_day_stock < -100, false) as is_critical, total as Total_Historico,
       row_number() over (order by last_day_stock nulls last, ProductId, ProductName_es, InventLocationId, LabelId, CompanyId),
       row_number() over (order by ProductId, ProductName_es, InventLocationId, LabelId, CompanyId),
       row_number() over (order by ProductName_es, ProductId, InventLocationId, LabelId, CompanyId),
       row_number() over (order by InventLocationId, ProductId, ProductName_es, LabelId, CompanyId)
from keys join (
  select CompanyId, ProductId, ProductName_es, LabelId, InventLocationId, sum(stock_first) as total from cells group by all
) using (CompanyId, ProductId, ProductName_es, LabelId, InventLocationId)
"""

PERIOD_COMPARISON = "with " + TYPED_HISTORY + """,
ranges as (
  select 'a' as period, max(fecha) - 13 as first, max(fecha) - 7 as last from h
  union all select 'b', max(fecha) - 6, max(fecha) from h
),
means as (
  select period, InventLocationId, ProductId, sum(Stock) / any_value(loads) as stock,
         coalesce(cast(sum(cast(CostStock as decimal(38, 4))) as double), 0) / any_value(loads) as cost
  from f join ranges on fecha between first and last
  join (select period, count(distinct fecha) as loads from h join ranges on fecha between first and last group by all)
    using (period)
  where Stock < 0 group by all
),
both_periods as (
  select InventLocationId, ProductId, a.stock as sa, b.stock as sb, a.cost as ca, b.cost as cb
  from (from means where period = 'a') a full join (from means where period = 'b') b using (InventLocationId, ProductId)
)
select InventLocationId, ProductId, coalesce(sa, 0), coalesce(sb, 0), coalesce(ca, 0), coalesce(cb, 0),
       abs(coalesce(sb, 0)) - abs(coalesce(sa, 0)) as change,
       case when sa is null then 'Nuevo' when sb is null then 'Resuelto' when abs(sb) > abs(sa) then 'Empeora'
            when abs(sb) < abs(sa) then 'Mejora' else 'Igual' end
from both_periods
"""

COST_COMPLETION = "with " + TYPED_HISTORY + """,
loads as (select distinct on (id) * replace (case when isnan(CostStock) then null else CostStock end as CostStock) from h),
units as (
  select ProductId, quantile_cont(CostStock / Stock, 0.5) as unit_cost from loads
  where Stock <> 0 and CostStock / Stock > 0 group by ProductId
)
select id, fecha, ProductId, Stock, CostStock, unit_cost, coalesce(CostStock, Stock * unit_cost) as cost,
       case when CostStock is null and unit_cost is null then 'Sin costo' when CostStock is null then 'Completado'
            when (CostStock > 0 and Stock < 0) or (CostStock < 0 and Stock > 0) then 'Signo' else 'Original' end as estado
from loads left join units using (ProductId)
"""

CORRECTED = TYPED_HISTORY + """,
loads as (
  select distinct on (id) *, case when trim(coalesce(LabelId, '')) = '' or LabelId = 'SIN_PALLET' then id end as alone
  from h
),
corrected as (
  select id, fecha, CompanyId, InventLocationId, ProductId, ProductName_es, LabelId, Stock, CostStock, created_at,
         count(*) over (partition by fecha, ProductId, LabelId, trim(InventLocationId), alone) as loads,
         lead(Stock) over newest as previous_stock
  from loads
  window newest as (partition by fecha, ProductId, LabelId, trim(InventLocationId), alone
                    order by created_at desc nulls last, id desc)
  qualify row_number() over newest = 1
)
"""

HISTORY_CORRECTED = "with " + CORRECTED + "select * from corrected"

SHORTAGE_TRANSFER_PLAN = "with " + CORRECTED + """,
balance as (
  select ProductId, trim(InventLocationId) as place, sum(Stock) as units from corrected
  where fecha = (select max(fecha) from h) and InventLocationId is not null group by all having sum(Stock) <> 0
),
lined as (
  select *, sum(abs(units)) over (partition by ProductId, units > 0 order by abs(units) desc, place) as upto from balance
),
spans as (select *, upto - abs(units) as start from lined),
filled as (
  select n.ProductId, s.place as origin, n.place as destination,
         least(n.upto, s.upto) - greatest(n.start, s.start) as units
  from spans n join spans s on n.ProductId = s.ProductId and n.units < 0 and s.units > 0 and n.start < s.upto and s.start < n.upto
)
select * from filled
union all
select n.ProductId, null, n.place, abs(n.units) - coalesce(sum(f.units), 0)
from spans n left join filled f on f.ProductId = n.ProductId and f.destination = n.place
where n.units < 0 group by n.ProductId, n.place, n.units having abs(n.units) > coalesce(sum(f.units), 0)
"""

ERP_HISTORY_RECONCILE = "with " + CORRECTED + r""",
lines as (
  select cast(try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})', 1), ''), '%Y%m%d') as date) as fecha,
         trim(split_part(replace(coalesce(codigo_articulo, 'nan'), ',', ''), '.', 1)) as Codigo,
         trim(coalesce(almacen, 'nan')) as Almacen,
         case when regexp_matches(inventario_fisico, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
              then cast(trim(inventario_fisico) as decimal(38, 10)) end as q
  from erp_rows
),
erp as (select fecha, Codigo, Almacen, sum(q) as e from lines where fecha is not null and q is not null group by all),
historico as (
  select fecha, trim(split_part(replace(ProductId, ',', ''), '.', 1)) as Codigo,
         trim(coalesce(InventLocationId, 'nan')) as Almacen, sum(Stock) as h
  from corrected where fecha in (select fecha from lines) group by all
)
select fecha, Codigo, Almacen, e::double, h, coalesce(h, 0)::double - coalesce(e, 0)::double,
       case when h is null then 'Solo ERP' when e is null then 'Solo histórico' when h = e then 'Igual' else 'Difiere' end
from erp full join historico using (fecha, Codigo, Almacen)
"""

MONTHLY_EXECUTIVE_REPORT = "with " + TYPED_HISTORY + """,
month as (select distinct on (id) * from h where fecha >= (select max(fecha) - 30 from h)),
negative as (select *, cast(CostStock as decimal(38, 4)) as cost from month where CostStock < 0),
ends as (select min(fecha) as first, max(fecha) as last from month),
trend as (
  select m.fecha, abs(coalesce(sum(cost)::double, 0)) as cost_abs, abs(coalesce(sum(n.Stock), 0)) as stock_abs,
         count(distinct n.ProductId) as products
  from month m left join negative n using (id) group by m.fecha
),
keyed as (
  select 'zona' as seccion, CompanyId as clave, * from negative union all select 'producto', ProductId, * from negative
),
ranked as (
  select seccion, clave, abs(sum(cost) filter (where fecha = last)::double) as cost_abs,
         abs(sum(Stock) filter (where fecha = last)) as stock_abs,
         count(distinct ProductId) filter (where fecha = last) as products,
         abs(sum(cost) filter (where fecha = first)::double) as base
  from keyed, ends where clave is not null group by seccion, clave
)
select 'tendencia', row_number() over (order by fecha), strftime(fecha, '%Y-%m-%d'), cost_abs, stock_abs, products,
       (cost_abs / (select nullif(cost_abs, 0) from trend, ends where fecha = first) - 1) * 100
from trend
union all
select seccion, row_number() over (partition by seccion order by cost_abs desc, clave) as posicion, clave, cost_abs,
       stock_abs, products, (cost_abs / base - 1) * 100
from ranked where cost_abs is not null qualify posicion <= 5
"""

HISTORY_SQL = {
    "history_kpis": HISTORY_KPIS,
    "zone_cost_summary": ZONE_COST_SUMMARY,
    "zone_detail": ZONE_DETAIL,
    "warehouse_detail": WAREHOUSE_DETAIL,
    "history_filtered": HISTORY_FILTERED,
    "top_zones_by_cost": TOP_ZONES_BY_COST,
    "warehouse_comparison": WAREHOUSE_COMPARISON,
    "filtered_kpis": FILTERED_KPIS,
    "history_evolution": HISTORY_EVOLUTION,
    "zone_distribution": ZONE_DISTRIBUTION,
    "top_warehouses_by_stock": TOP_WAREHOUSES_BY_STOCK,
    "products_active_semi": PRODUCTS_ACTIVE_SEMI,
    "filter_options": FILTER_OPTIONS,
    "history_pivot_long": HISTORY_PIVOT_LONG,
    "active_pivot_rows": ACTIVE_PIVOT_ROWS,
    "pivot_row_totals": PIVOT_ROW_TOTALS,
    "cell_bands": CELL_BANDS,
    "critical_rows": CRITICAL_ROWS,
    "pivot_counts": PIVOT_COUNTS,
    "pivot_page": PIVOT_PAGE,
    "filtered_overview": FILTERED_OVERVIEW,
    "heatmap_matrix": HEATMAP_MATRIX,
    "pallet_series": PALLET_SERIES,
    "zone_trend": ZONE_TREND,
    "pivot_page_true_top": PIVOT_PAGE_TRUE_TOP,
    "history_view_stats": HISTORY_VIEW_STATS,
    "shortage_spells": SHORTAGE_SPELLS,
    "history_table_orders": HISTORY_TABLE_ORDERS,
    "period_comparison": PERIOD_COMPARISON,
    "cost_completion": COST_COMPLETION,
    "shortage_transfer_plan": SHORTAGE_TRANSFER_PLAN,
    "erp_history_reconcile": ERP_HISTORY_RECONCILE,
    "monthly_executive_report": MONTHLY_EXECUTIVE_REPORT,
}
