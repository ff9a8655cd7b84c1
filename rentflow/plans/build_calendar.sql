-- Date dimension over the span of the daily property baseline.
WITH span AS (
  SELECT CAST(strptime(CAST(min(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS lo,
         CAST(strptime(CAST(max(DateKey) AS VARCHAR), '%Y%m%d') AS DATE) AS hi FROM baseline_property_daily),
d AS (SELECT CAST(g.x AS DATE) AS Date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(x))
SELECT CAST(strftime(Date, '%Y%m%d') AS INTEGER) AS DateKey, Date,
       CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
       CAST(month(Date) AS INTEGER) AS MonthNumber, monthname(Date) AS MonthName,
       CAST(floor((dayofyear(Date) + 6 - (isodow(Date) - 1)) / 7) AS INTEGER) AS WeekOfYear,
       CAST(isodow(Date) AS INTEGER) AS DayOfWeekNumber, dayname(Date) AS DayOfWeekName,
       CASE WHEN isodow(Date) >= 6 THEN 1 ELSE 0 END AS IsWeekend,
       CASE WHEN Date = last_day(Date) THEN 1 ELSE 0 END AS IsMonthEnd
FROM d
