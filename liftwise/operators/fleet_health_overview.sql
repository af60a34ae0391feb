-- One row per machine: class, compaction share, anomaly reasons and safety alerts.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz)),
cls AS (SELECT machine, CASE WHEN bool_or(coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) <> 0, false)) THEN 'forklift' ELSE 'truck' END AS vehicle_type
        FROM kept GROUP BY machine),
pct AS (SELECT machine, 100.0 * count(*) FILTER (WHERE z AND pz) / count(*) AS percentage_deleted FROM marked GROUP BY machine),
lam AS (
WITH r AS (
  SELECT machine, seq, ts_ms,
         coalesce(CASE WHEN isnan(load) THEN NULL ELSE load END, 0) > 0 AS loaded,
         coalesce(CASE WHEN isnan(speed) THEN NULL ELSE speed END, 0) AS speed0
  FROM readings WHERE ts_ms IS NOT NULL),
o AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap,
         lag(loaded) OVER w AS prev_loaded,
         coalesce(lag(speed0) OVER w, 0) AS prev_speed,
         row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
med AS (SELECT machine, quantile_cont(gap, 0.5) AS mg FROM o GROUP BY machine),
d AS (
  SELECT o.*,
         CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur,
         (rn = 1 OR loaded <> prev_loaded) AS chg
  FROM o JOIN med USING (machine)),
runs AS (
  SELECT *, sum(chg::INT) OVER (PARTITION BY machine ORDER BY ts_ms, seq
                                ROWS UNBOUNDED PRECEDING) AS run_id
  FROM d),
seg AS (
  SELECT machine, run_id, bool_or(loaded) AS state, sum(dur) AS dur,
         count(*) FILTER (WHERE chg AND (speed0 > 0.2 OR prev_speed > 0.2)) AS ff
  FROM runs GROUP BY machine, run_id),
m AS (
  SELECT machine, sum(dur) AS total_ms,
         sum(CASE WHEN state THEN dur ELSE 0 END) AS loaded_ms,
         count(*) AS runs,
         count(*) FILTER (WHERE state) AS load_segments,
         count(*) FILTER (WHERE state AND dur < 10000) AS short_load_segments,
         quantile_cont(dur, 0.5) FILTER (WHERE state) AS mlo,
         quantile_cont(dur, 0.5) FILTER (WHERE NOT state) AS mun,
         sum(ff) AS ff
  FROM seg GROUP BY machine),
a AS (SELECT DISTINCT machine FROM readings)
SELECT a.machine,
       coalesce(total_ms / 3600000.0, 0) AS total_hours,
       coalesce(CASE WHEN total_ms > 0 THEN loaded_ms / total_ms END, 0) AS duty_cycle,
       coalesce(CASE WHEN total_ms > 0 THEN greatest(runs - 1, 0) / (total_ms / 3600000.0) END, 0)
         AS toggles_per_hour,
       coalesce(load_segments, 0)::BIGINT AS load_segments,
       coalesce(short_load_segments, 0)::BIGINT AS short_load_segments,
       coalesce(CASE WHEN load_segments > 0 THEN short_load_segments / load_segments END, 0)
         AS short_load_ratio,
       coalesce(mlo, 0) / 1000.0 AS median_load_duration_s,
       coalesce(mun, 0) / 1000.0 AS median_unload_duration_s,
       coalesce(ff, 0)::BIGINT AS fast_flip_count,
       coalesce(CASE WHEN total_ms > 0 THEN ff / (total_ms / 3600000.0) END, 0) AS fast_flips_per_hour
FROM a LEFT JOIN m USING (machine)

),
rs AS (SELECT machine, list_filter([
    CASE WHEN short_load_ratio >= 0.35 THEN 'short load ratio ' || printf('%.0f', short_load_ratio * 100) || '% >= 35%' END,
    CASE WHEN toggles_per_hour >= 12 THEN 'toggles/hour ' || printf('%.2f', toggles_per_hour) || ' >= 12.00' END,
    CASE WHEN fast_flips_per_hour >= 2 THEN 'fast flips/hour ' || printf('%.2f', fast_flips_per_hour) || ' >= 2.00' END
  ], lambda x: x IS NOT NULL) AS anomaly_reasons FROM lam),
timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, (CASE WHEN isnan(height) THEN NULL ELSE height END) > 0.5 AND (CASE WHEN isnan(speed) THEN NULL ELSE speed END) > 8 AS os,
  (CASE WHEN isnan(height) THEN NULL ELSE height END) > 3.5 AND (CASE WHEN isnan(speed) THEN NULL ELSE speed END) > 1 AS tm, (CASE WHEN isnan(height) THEN NULL ELSE height END) > 0.5 AS raised
  FROM readings WHERE ts_ms IS NOT NULL AND (CASE WHEN isnan(height) THEN NULL ELSE height END) IS NOT NULL AND (CASE WHEN isnan(speed) THEN NULL ELSE speed END) IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
c AS (
  SELECT *, os AND NOT coalesce(lag(os) OVER w, false) AS os_in, tm AND NOT coalesce(lag(tm) OVER w, false) AS tm_in,
         (rn = 1 OR raised <> lag(raised) OVER w) AS rc
  FROM d WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
m AS (
  SELECT machine, sum(dur) AS ms, sum(CASE WHEN os THEN dur ELSE 0 END) AS os_ms,
         sum(CASE WHEN tm THEN dur ELSE 0 END) AS tm_ms, count(*) FILTER (WHERE os_in) AS ose,
         count(*) FILTER (WHERE tm_in) AS tme, count(*) FILTER (WHERE rc) AS runs
  FROM c GROUP BY machine),
s AS (
  SELECT machine, ms / 3600000.0 AS hours_observed, ose::BIGINT AS overspeed_events,
         coalesce(os_ms / nullif(ms, 0), 0) AS overspeed_time_pct,
         coalesce(ose / nullif(ms / 3600000.0, 0), 0) AS overspeed_rate_per_hr,
         tme::BIGINT AS tall_moving_events, coalesce(tm_ms / nullif(ms, 0), 0) AS tall_moving_time_pct,
         coalesce(tme / nullif(ms / 3600000.0, 0), 0) AS tall_moving_rate_per_hr,
         coalesce(greatest(runs - 1, 0) / nullif(ms / 3600000.0, 0), 0) AS height_toggle_rate_per_hr
  FROM m),
a AS (
  SELECT s.*, list_filter([
      CASE WHEN overspeed_rate_per_hr >= 4 THEN 'Overspeed w/raised forks ' || printf('%.1f', overspeed_rate_per_hr) || '/hr ≥ 4.0/hr' END,
      CASE WHEN tall_moving_rate_per_hr >= 2 THEN 'Tall lift while moving ' || printf('%.1f', tall_moving_rate_per_hr) || '/hr ≥ 2.0/hr' END,
      CASE WHEN height_toggle_rate_per_hr >= 30 THEN 'Height toggles ' || printf('%.1f', height_toggle_rate_per_hr) || '/hr ≥ 30.0/hr' END
    ], lambda x: x IS NOT NULL) AS alerts
  FROM s)
SELECT cls.machine, vehicle_type, percentage_deleted, anomaly_reasons, a.alerts,
       (len(anomaly_reasons) + coalesce(len(a.alerts), 0))::INT AS issues
FROM cls JOIN pct USING (machine) JOIN rs USING (machine) LEFT JOIN a USING (machine)
