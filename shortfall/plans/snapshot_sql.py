"""Reference SQL (DuckDB dialect) for the snapshot-file and ERP jobs, over the
raw ``report_rows`` and ``erp_rows`` tables."""

SNAPSHOT_SOURCE = r"""
dated as (
  select distinct on (source_file, row_no) *,
         cast(try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})', 1), ''), '%Y%m%d') as date)
           as Fecha_Reporte
  from report_rows
),
clean as (
  select source_file as Archivo_Origen, row_no,
         trim(split_part(replace(coalesce(codigo, 'nan'), ',', ''), '.', 1)) as Codigo,
         coalesce(nombre, 'nan') as Nombre,
         trim(split_part(replace(coalesce(id_pallet, 'nan'), ',', ''), '.', 1)) as ID_Pallet,
         coalesce(almacen, 'nan') as Almacen,
         case when regexp_matches(inventario_fisico, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
              then cast(trim(inventario_fisico) as double) else 0 end as Cantidad_Negativa,
         Fecha_Reporte
  from dated where Fecha_Reporte is not null
),
lines as (
  select *, Codigo || '_' || ID_Pallet as ID_Unico_Pallet from clean where Cantidad_Negativa < 0
)
"""

# Pivot cells and the per-pallet analysis over a CTE named ``lines``.
ANALYSIS_CTES = r"""
cells as (
  select Codigo, Nombre, ID_Pallet, Almacen, Fecha_Reporte,
         arg_min(Cantidad_Negativa, (Fecha_Reporte, Archivo_Origen, row_no)) as Cantidad, count(*) as lines
  from lines group by all
),
pallets as (
  select ID_Unico_Pallet,
         arg_min(Codigo, (Fecha_Reporte, Archivo_Origen, row_no)) as Codigo,
         arg_min(Nombre, (Fecha_Reporte, Archivo_Origen, row_no)) as Nombre,
         arg_min(ID_Pallet, (Fecha_Reporte, Archivo_Origen, row_no)) as ID_Pallet,
         arg_min(Almacen, (Fecha_Reporte, Archivo_Origen, row_no)) as Almacen,
         min(Fecha_Reporte) as Primera_Aparicion, max(Fecha_Reporte) as Ultima_Aparicion,
         count(*) as Veces_Reportado, sum(cast(Cantidad_Negativa as decimal(38, 10)))::double / count(*) as Cantidad_Promedio,
         min(Cantidad_Negativa) as Cantidad_Minima, max(Cantidad_Negativa) as Cantidad_Maxima,
         sum(cast(Cantidad_Negativa as decimal(38, 10)))::double as Cantidad_Suma,
         cast(date_diff('day', min(Fecha_Reporte), max(Fecha_Reporte)) + 1 as int) as Dias_Acumulados,
         abs(sum(cast(Cantidad_Negativa as decimal(38, 10)))::double / count(*)) as x
  from lines group by ID_Unico_Pallet
),
stats as (
  select count(*) as n, count(distinct x) as nd, min(x) as mn, max(x) as mx,
         quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as q2, quantile_cont(x, 0.75) as q3,
         max(Ultima_Aparicion) as latest
  from pallets
),
analysis as (
  select p.* exclude (x),
         case when s.nd = 1 then 'Medio'
              when s.n < 4 then case when p.x > s.q2 then 'Crítico' else 'Bajo' end
              when s.mn < s.q1 and s.q1 < s.q2 and s.q2 < s.q3 and s.q3 < s.mx then
                case when p.x <= s.q1 then 'Bajo' when p.x <= s.q2 then 'Medio'
                     when p.x <= s.q3 then 'Alto' else 'Crítico' end
              when p.x > 1.5 * s.q2 then 'Alto' when p.x > s.q2 then 'Medio' else 'Bajo' end as Severidad,
         case when p.Ultima_Aparicion = s.latest then 'Activo' else 'Resuelto' end as Estado,
         cast(p.Dias_Acumulados * p.x as double) as Score_Criticidad
  from pallets p, stats s
)
"""

SNAPSHOT_LINES = SNAPSHOT_SOURCE + ",\n" + ANALYSIS_CTES


SNAPSHOT_PIVOT_LONG = "with " + SNAPSHOT_LINES + "select * from cells"

PALLET_ANALYSIS = "with " + SNAPSHOT_LINES + "select * from analysis"

REPORT_FILE_DATES = r"""
with files as (select source_file, count(distinct row_no) as lines from report_rows group by source_file)
select source_file, lines, nullif(regexp_extract(source_file, '([0-9]{8})', 1), '') as digits,
       cast(try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})', 1), ''), '%Y%m%d') as date)
         as report_date,
       cast(try_strptime(list_filter(string_split(source_file, '_'),
                                     lambda p: regexp_matches(p, '^[0-9]{8}$'))[1], '%Y%m%d') as date)
         as strict_date,
       try_strptime(nullif(regexp_extract(source_file, '([0-9]{8})', 1), ''), '%Y%m%d') is not null
         as loaded
from files
"""

RECURRENCES = "with " + SNAPSHOT_LINES + """
select ID_Unico_Pallet,
       arg_min(Codigo, (Fecha_Reporte, Archivo_Origen, row_no)) as Codigo,
       arg_min(Nombre, (Fecha_Reporte, Archivo_Origen, row_no)) as Nombre,
       arg_min(Almacen, (Fecha_Reporte, Archivo_Origen, row_no)) as Almacen,
       array_to_string(list_transform(list_sort(list_distinct(list(Fecha_Reporte))),
                                      lambda d: strftime(d, '%d-%m-%Y')), ', ') as Fechas
from lines group by ID_Unico_Pallet
having count(distinct Fecha_Reporte) >= 2
   and date_diff('day', min(Fecha_Reporte), max(Fecha_Reporte)) + 1 > count(distinct Fecha_Reporte)
"""

ANALYSIS_KPIS = "with " + SNAPSHOT_LINES + """
select count(*) as pallets, count(*) filter (where Estado = 'Activo') as active,
       coalesce(round_even(avg(Dias_Acumulados), 1), 0) as mean_days,
       coalesce(round_even(sum(Cantidad_Suma), 0), 0) as total_negative
from analysis
"""

SEVERITY_COUNTS = "with " + SNAPSHOT_LINES + """
select Severidad, count(*) as pallets from analysis group by Severidad
"""

TOP_CRITICAL_PALLETS = "with " + SNAPSHOT_LINES + """
select cast(row_number() over (order by Score_Criticidad desc, ID_Unico_Pallet) as int) as rank,
       ID_Unico_Pallet, Codigo, Nombre, Almacen, Dias_Acumulados, Cantidad_Promedio, Severidad, Estado,
       Score_Criticidad
from analysis qualify rank <= 10
"""

EVOLUTION_FROM_PIVOT = "with " + SNAPSHOT_LINES + """
select Fecha_Reporte, abs(sum(Cantidad)) as Total_Negativo from cells group by Fecha_Reporte
"""

EVOLUTION_FILTERED = "with " + SNAPSHOT_LINES + """
select Fecha_Reporte, abs(sum(Cantidad)) as Total_Negativo from cells group by Fecha_Reporte
having abs(sum(Cantidad)) <> 0
"""

WAREHOUSE_DISTRIBUTION = "with " + SNAPSHOT_LINES + """
select Almacen, abs(sum(Cantidad)) as total from cells
where lower(Almacen) not in ('nan', 'n/a', 'none', '')
group by Almacen having abs(sum(Cantidad)) <> 0
"""

WAREHOUSE_DISTRIBUTION_FILTERED = "with " + SNAPSHOT_LINES + """
select Almacen, abs(sum(Cantidad)) as total from cells group by Almacen having abs(sum(Cantidad)) <> 0
"""

PIVOT_VIEW_FILTERED = "with " + SNAPSHOT_LINES + """
select Codigo, Nombre, ID_Pallet, Almacen, Fecha_Reporte, Cantidad from cells
"""

ANALYSIS_VIEW = "with " + SNAPSHOT_LINES + """
select ID_Unico_Pallet, Almacen, Severidad, Estado, Dias_Acumulados, Score_Criticidad from analysis
"""

ERP_LINES = r"""
parsed as (
  select *,
         case when regexp_matches(inventario_fisico, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
              then cast(trim(inventario_fisico) as double) end as qty,
         id_pallet is not null and trim(id_pallet) <> '' as pallet_ok
  from erp_rows
),
erp as (
  select source_file, row_no,
         coalesce(try_cast(case when regexp_matches(trim(split_part(replace(codigo_articulo, ',', ''), '.', 1)),
                                                    '^[+-]?[0-9]+$')
                                then trim(split_part(replace(codigo_articulo, ',', ''), '.', 1)) end as bigint), 0)
           as Codigo,
         coalesce(nombre_producto, 'nan') as Nombre, coalesce(almacen, 'nan') as Almacen,
         coalesce(try_cast(case when regexp_matches(trim(split_part(replace(id_pallet, ',', ''), '.', 1)),
                                                    '^[+-]?[0-9]+$')
                                then trim(split_part(replace(id_pallet, ',', ''), '.', 1)) end as bigint), 0)
           as ID_Pallet,
         qty as Inventario_Fisico,
         case when regexp_matches(fisica_disponible, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$')
              then cast(trim(fisica_disponible) as double) end as Disponible
  from parsed where qty < 0 and pallet_ok
)
"""

ERP_PREPROCESS = "with " + ERP_LINES + "select * from erp"

ERP_STATS = "with " + ERP_LINES + r"""
select p.source_file,
       strptime(regexp_extract(p.source_file, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') as export_ts,
       count(*) as total_rows, count(*) filter (where qty < 0) as negative_lines,
       count(*) filter (where qty < 0 and pallet_ok) as kept_rows,
       coalesce(sum(qty), 0) as total_quantity,
       (select count(distinct e.ID_Pallet) from erp e where e.source_file = p.source_file) as unique_pallets
from parsed p group by p.source_file
"""

WAREHOUSE_ROW_COUNTS = "with " + ERP_LINES + "select Almacen, count(*) as rows from erp group by Almacen"

ERP_SNAPSHOT_ANALYSIS = "with " + ERP_LINES + r""",
lines as (
  select source_file as Archivo_Origen, row_no, cast(Codigo as varchar) as Codigo, Nombre,
         cast(ID_Pallet as varchar) as ID_Pallet, Almacen, Inventario_Fisico as Cantidad_Negativa,
         cast(try_strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') as date) as Fecha_Reporte,
         cast(Codigo as varchar) || '_' || cast(ID_Pallet as varchar) as ID_Unico_Pallet
  from erp
  where try_strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') is not null
),
""" + ANALYSIS_CTES + "select * from analysis"

SNAPSHOT_HEATMAP_MATRIX = "with " + SNAPSHOT_LINES + """,
chosen as (select distinct Codigo, Nombre, ID_Pallet, Almacen from cells
           order by Codigo, Nombre, ID_Pallet, Almacen limit 20),
days as (select distinct Fecha_Reporte from cells)
select k.*, d.Fecha_Reporte, coalesce(c.Cantidad, 0) as value
from chosen k cross join days d
left join cells c using (Codigo, Nombre, ID_Pallet, Almacen, Fecha_Reporte)
"""

SNAPSHOT_PALLET_SERIES = "with " + SNAPSHOT_LINES + """,
chosen as (select distinct Codigo, Nombre, ID_Pallet, Almacen from cells
           order by Codigo, Nombre, ID_Pallet, Almacen limit 10)
select Codigo || '_' || ID_Pallet as pallet, Nombre, Almacen, Fecha_Reporte, Cantidad as value
from cells join chosen using (Codigo, Nombre, ID_Pallet, Almacen)
where Cantidad <> 0
"""

TOP_N_REPORT = "with " + SNAPSHOT_LINES + """,
top as (select row_number() over (order by Score_Criticidad desc, ID_Unico_Pallet) as rank, *
        from analysis qualify rank <= 10),
first_key as (select Codigo, ID_Pallet, min({'Nombre': Nombre, 'Almacen': Almacen}) as k from cells
              where (Codigo, ID_Pallet) in (select (Codigo, ID_Pallet) from top) group by all)
select cast(t.rank as int) as rank, t.ID_Unico_Pallet, t.Score_Criticidad, c.Nombre, c.Almacen,
       c.Fecha_Reporte, c.Cantidad
from top t join first_key f using (Codigo, ID_Pallet)
join cells c on c.Codigo = t.Codigo and c.ID_Pallet = t.ID_Pallet
            and c.Nombre = f.k['Nombre'] and c.Almacen = f.k['Almacen']
"""

SNAPSHOT_SQL = {
    "snapshot_pivot_long": SNAPSHOT_PIVOT_LONG,
    "pallet_analysis": PALLET_ANALYSIS,
    "pallet_analysis_filtered": PALLET_ANALYSIS,
    "report_file_dates": REPORT_FILE_DATES,
    "recurrences": RECURRENCES,
    "analysis_kpis": ANALYSIS_KPIS,
    "severity_counts": SEVERITY_COUNTS,
    "top_critical_pallets": TOP_CRITICAL_PALLETS,
    "evolution_from_pivot": EVOLUTION_FROM_PIVOT,
    "evolution_filtered": EVOLUTION_FILTERED,
    "warehouse_distribution": WAREHOUSE_DISTRIBUTION,
    "warehouse_distribution_filtered": WAREHOUSE_DISTRIBUTION_FILTERED,
    "pivot_view_filtered": PIVOT_VIEW_FILTERED,
    "analysis_view": ANALYSIS_VIEW,
    "erp_preprocess": ERP_PREPROCESS,
    "erp_stats": ERP_STATS,
    "warehouse_row_counts": WAREHOUSE_ROW_COUNTS,
    "snapshot_heatmap_matrix": SNAPSHOT_HEATMAP_MATRIX,
    "snapshot_pallet_series": SNAPSHOT_PALLET_SERIES,
    "top_n_report": TOP_N_REPORT,
    "erp_snapshot_analysis": ERP_SNAPSHOT_ANALYSIS,
}
