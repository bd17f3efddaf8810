-- As-of date and subtitle of all published dates (DuckDB).
SELECT max(process_dt) AS as_of,
       'Figures for ' || strftime(max(process_dt), '%d/%m/%Y') || ' · unit: VND · rates % a year' AS caption
FROM ($published_summary)
HAVING max(process_dt) IS NOT NULL
