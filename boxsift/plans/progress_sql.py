"""DuckDB reference queries for the jobs in ``progress``."""


def meter_ctes(events_table: str = "progress_events") -> str:
    """Build the CTEs ``ordered`` (deduplicated events per task) and ``readings`` (applied events with progress metrics)."""
    return f"""
ordered AS (
    SELECT *, epoch_us(ts) AS at_us, row_number() OVER so_far AS place,
           epoch_us(ts) - lag(epoch_us(ts)) OVER so_far AS gap_us, lag(event_id) OVER so_far AS previous_id,
           last_value(total IGNORE NULLS) OVER so_far AS stated_total,
           count(*) FILTER (kind = 'close') OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
               AS applied,
           CASE WHEN kind = 'update' THEN coalesce(delta, 1) END AS added
    FROM (SELECT DISTINCT * FROM {events_table}) WINDOW so_far AS (PARTITION BY task_id ORDER BY ts, event_id)),
stretches AS (
    SELECT *, place = 1 OR kind IN ('start', 'reset') AS opens,
           count(*) FILTER (opens) OVER (PARTITION BY task_id ORDER BY place)::INT - 1 AS stretch_no,
           place = max(place) OVER (PARTITION BY task_id) AS is_last,
           CASE WHEN added > 0 AND gap_us > 0 THEN gap_us / 1e6 / added END AS sample
    FROM ordered WHERE applied),
readings AS (
    SELECT *, coalesce(sum(CASE WHEN kind = 'start' THEN delta ELSE added END) OVER so_far, 0) AS n,
           coalesce(sum(gap_us) FILTER (NOT opens AND kind <> 'unpause') OVER so_far, 0) / 1e6 AS elapsed_s,
           CASE WHEN isfinite(stated_total) THEN stated_total END AS finite_total,
           CASE WHEN finite_total <> 0 AND finite_total > n - 0.5 THEN finite_total END AS credible_total
    FROM stretches WINDOW so_far AS (PARTITION BY task_id, stretch_no ORDER BY place))
"""


def moving_average_sql(values: str) -> str:
    return f"list_reduce({values}, lambda average, x: 0.3e0 * x + 0.7e0 * average)"


def throttled_updates_sql(
    events_table: str, initial_threshold: str, next_threshold: str
) -> str:
    """Build a recursive query that throttles updates, advancing every task by one event per iteration."""
    return f"""
WITH RECURSIVE {meter_ctes(events_table)},
steps AS MATERIALIZED (SELECT event_id, task_id, place, kind, at_us, added FROM ordered WHERE applied),
walk(event_id, task_id, place, mark_us, unreported, threshold, kept, advance, gap_s) AS (
    SELECT event_id, task_id, 0::BIGINT, at_us, 0e0, {initial_threshold}, false, 0e0, 0e0 FROM steps WHERE place = 1
    UNION ALL
    SELECT event_id, task_id, place,
           CASE WHEN kept OR kind IN ('start', 'reset', 'unpause') THEN at_us ELSE mark_us END,
           CASE WHEN kept OR kind IN ('start', 'reset') THEN 0 ELSE advance END,
           CASE WHEN kept THEN {next_threshold} ELSE threshold END, kept, advance, gap_s
    FROM (SELECT *, kind = 'update' AND advance >= threshold AND gap_s >= 0.1e0 AS kept
          FROM (SELECT s.*, w.mark_us, w.threshold, w.unreported + greatest(s.added, 0) AS advance,
                       (s.at_us - w.mark_us) / 1e6 AS gap_s
                FROM walk w JOIN steps s ON s.task_id = w.task_id AND s.place = w.place + 1)))
SELECT event_id, task_id, advance, gap_s, threshold FROM walk WHERE kept"""


ADAPTIVE_THRESHOLD = """
    CASE WHEN gap_s >= 10 THEN advance * 0.1e0 / gap_s ELSE 0.3e0 * advance * (0.1e0 / gap_s) + 0.7e0 * threshold END"""


def _format_si(value: str, divisor: int) -> str:
    branches = []
    for prefix in ("", "k", "M", "G", "T", "P", "E", "Z"):
        for decimals, upper_bound in ((2, "9.995e0"), (1, "99.95e0"), (0, "999.5e0")):
            branches.append(
                f"WHEN abs({value}) < {upper_bound} THEN printf('%.{decimals}f{prefix}', {value})"
            )
        value = f"{value} / {divisor}"
    return f"CASE {' '.join(branches)} ELSE printf('%.1fY', {value}) END"


def _format_duration(seconds: str) -> str:
    whole_seconds = f"trunc({seconds})::BIGINT"
    seconds_past_hour = f"({whole_seconds} % 3600 + 3600) % 3600"
    hours_prefix = f"CASE WHEN {whole_seconds} BETWEEN 0 AND 3599 THEN '' ELSE floor({whole_seconds} / 3600)::BIGINT || ':' END"
    return f"{hours_prefix} || printf('%02d:%02d', {seconds_past_hour} // 60, {seconds_past_hour} % 60)"


def _format_rate(unit: str) -> str:
    return f"""CASE WHEN coalesce(rate, 0) = 0 THEN '?{unit}/s'
                    WHEN rate > 0 AND rate < 1 THEN {_format_si("1 / rate", 1000)} || 's/{unit}'
                    ELSE {_format_si("rate", 1000)} || '{unit}/s' END"""


RUNNING_PROGRESS = f"WITH {meter_ctes()} SELECT event_id, task_id, n, finite_total AS total FROM readings"

SMOOTHED_RATE = f"""
WITH {meter_ctes()}
SELECT event_id, task_id, seconds_per_item, 1 / seconds_per_item AS rate
FROM (SELECT event_id, task_id, {moving_average_sql("samples")} AS seconds_per_item
      FROM (SELECT event_id, task_id,
                   list(sample) FILTER (sample IS NOT NULL) OVER (PARTITION BY task_id ORDER BY place) AS samples
            FROM readings))"""

ACTIVE_ELAPSED = f"""
WITH {meter_ctes()}
SELECT task_id, stretch_no, count(*) AS n_events, arg_max(n, place) AS n, arg_max(elapsed_s, place) AS active_s,
       coalesce(sum(gap_us) FILTER (NOT opens AND kind = 'unpause'), 0) / 1e6 AS paused_s
FROM readings GROUP BY ALL"""

RATE_SERIES = f"""
WITH {meter_ctes()}
SELECT r.event_id, r.task_id, r.added / nullif(r.gap_us / 1e6, 0) AS instant_rate,
       r.n / nullif(r.elapsed_s, 0) AS overall_rate
FROM readings r JOIN readings final ON final.task_id = r.task_id AND final.is_last
WHERE r.kind = 'update' AND (final.finite_total <> 0 OR final.at_us - r.at_us <= 66000000)"""

PROGRESS_STATS = f"""
WITH {meter_ctes()}
SELECT task_id, n, credible_total AS total, elapsed_s, 100 * n / credible_total AS percent_done,
       n / nullif(elapsed_s, 0) AS rate, 1 / nullif(rate, 0) AS seconds_per_item,
       (credible_total - n) / nullif(rate, 0) AS seconds_left, elapsed_s + seconds_left AS projected_s
FROM readings WHERE is_last"""

PROGRESS_REPORT = f"""
SELECT task_id, {_format_si("n", 1000)} AS count_text, coalesce({_format_si("total", 1000)}, '?') AS total_text,
       {_format_duration("elapsed_s")} AS elapsed_text, coalesce({_format_duration("seconds_left")}, '?') AS left_text,
       {_format_rate("it")} AS rate_text
FROM ({PROGRESS_STATS})"""

TASK_OUTCOMES = f"""
WITH {meter_ctes()}
SELECT task_id, n, finite_total AS total,
       CASE WHEN kind <> 'close' THEN 'running' WHEN finite_total <> 0 AND n < finite_total THEN 'failed'
            ELSE 'succeeded' END AS outcome,
       (SELECT count(*) FROM ordered o WHERE o.task_id = readings.task_id AND NOT o.applied) AS n_ignored
FROM readings WHERE is_last"""

TASK_STALLS = f"""
WITH {meter_ctes()}
SELECT task_id, count(*) AS n_stalls, count(*) FILTER (kind = 'unpause') AS n_pauses, sum(gap_us) / 1e6 AS stalled_s,
       max(gap_us) / 1e6 AS longest_s, first(previous_id ORDER BY gap_us DESC, place) AS longest_after_event
FROM readings WHERE gap_us >= 10000000 GROUP BY task_id"""

TUNE_SMOOTHING_FACTOR = f"""
WITH {meter_ctes()},
samples AS (
    SELECT gap_us / 1e6 AS seconds, added,
           list(sample) OVER (PARTITION BY task_id ORDER BY place
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM readings WHERE sample IS NOT NULL AND gap_us < 10000000),
scores AS (
    SELECT tenths::INT AS tenths, count(earlier) AS n_predictions,
           avg(abs(seconds - added * list_reduce(
               earlier, lambda average, x: tenths / 10 * x + (1 - tenths / 10) * average))) AS mean_error
    FROM range(1, 11) AS factors(tenths) LEFT JOIN samples ON true GROUP BY ALL)
SELECT *, n_predictions > 0 AND row_number() OVER (ORDER BY mean_error, tenths) = 1 AS is_best FROM scores"""

THROTTLE_EVENTS = f"SELECT * EXCLUDE (threshold) FROM ({throttled_updates_sql('progress_events', '5e0', 'threshold')})"

THROTTLE_ADAPTIVE = throttled_updates_sql("progress_events", "0e0", ADAPTIVE_THRESHOLD)

_REPORTS = """
    SELECT DISTINCT report_id, transfer_id, ts, coalesce(blocks, 1) AS blocks, coalesce(block_size, 1) AS block_size,
                    nullif(total_size, -1) AS total_size
    FROM transfer_reports"""

CUMULATIVE_TO_DELTA = f"""
SELECT report_id, transfer_id, delta_bytes, (sum(delta_bytes) OVER so_far)::BIGINT AS done_bytes,
       last_value(total_size IGNORE NULLS) OVER so_far AS total_bytes
FROM (SELECT *, (blocks - lag(blocks, 1, 0) OVER (PARTITION BY transfer_id ORDER BY ts, report_id)) * block_size
                    AS delta_bytes
      FROM ({_REPORTS}))
WINDOW so_far AS (PARTITION BY transfer_id ORDER BY ts, report_id)"""

TRANSFER_REPORT = f"""
SELECT transfer_id, {_format_si("n", 1024)} AS size_text,
       CASE WHEN total <> 0 AND total >= n THEN {_format_si("total", 1024)} ELSE '?' END AS total_text,
       {_format_duration("seconds")} AS elapsed_text, {_format_rate("B")} AS rate_text
FROM (SELECT transfer_id, last(blocks::DOUBLE * block_size ORDER BY ts, report_id) AS n,
             last(total_size::DOUBLE ORDER BY ts, report_id) FILTER (total_size IS NOT NULL) AS total,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds, n / nullif(seconds, 0) AS rate
      FROM ({_REPORTS}) GROUP BY transfer_id)"""

TRAINING_LOGS = """
    SELECT *, CASE WHEN isfinite(logs['size']) THEN logs['size'] ELSE 1 END AS size,
           CASE WHEN isfinite(logs['loss']) THEN logs['loss'] END AS loss,
           CASE WHEN isfinite(logs['acc']) THEN logs['acc'] END AS acc, cardinality(logs) > 0 AS has_entries
    FROM training_logs QUALIFY row_number() OVER (PARTITION BY log_id) = 1"""

EPOCH_ROLLUP = f"""
SELECT run_id, epoch, count(*) AS n_batches, sum(size) AS n_samples,
       last(CASE WHEN params.data_size > 0 AND params.batch_size > 0
                 THEN (params.data_size + params.batch_size - 1) // params.batch_size END ORDER BY ts, log_id)
           AS expected_batches,
       coalesce(list_sort(list_filter(last(map_keys(logs) ORDER BY ts, log_id) FILTER (has_entries),
                                      lambda name: name NOT IN ('batch', 'size'))), []) AS metric_names,
       last(loss ORDER BY ts, log_id) FILTER (has_entries) AS loss,
       last(acc ORDER BY ts, log_id) FILTER (has_entries) AS acc
FROM ({TRAINING_LOGS}) WHERE hook = 'batch_end' GROUP BY run_id, epoch"""

METRICS_REPORT = f"""
WITH entries AS (
    SELECT run_id, epoch, unnest(map_entries(logs), recursive := true)
    FROM (SELECT * FROM ({TRAINING_LOGS}) WHERE hook = 'epoch_end' AND has_entries
          QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, log_id DESC) = 1)),
forms AS (
    SELECT *, regexp_replace(printf('%.3g', value), '([+-])0', '\\1', 'g') AS short, value::VARCHAR AS plain
    FROM entries)
SELECT run_id, epoch,
       string_agg(key || '=' || CASE WHEN value IS NULL THEN 'None' WHEN isnan(value) THEN 'nan'
                                     WHEN contains(plain, 'e') OR length(short) < length(plain) THEN short
                                     ELSE plain END, ', ' ORDER BY key) AS metrics_text
FROM forms GROUP BY ALL"""

SMOOTHED_LOSS = f"""
SELECT log_id, run_id, {moving_average_sql("losses")} AS smoothed_loss
FROM (SELECT log_id, run_id,
             list(loss) FILTER (loss IS NOT NULL) OVER (PARTITION BY run_id ORDER BY ts, log_id) AS losses
      FROM ({TRAINING_LOGS}) WHERE hook = 'batch_end')"""

_LISTING_ENTRIES = r"""
    SELECT archive_name, line_id, found.size::BIGINT AS size, found.packed::BIGINT AS packed, found.name AS name,
           line_id = max(line_id) OVER (PARTITION BY archive_name) AS is_total
    FROM (SELECT *, regexp_extract(line_text, '(?s)([0-9]+)[[:space:]]+([0-9]+)[[:space:]]+(.*)',
                                   ['size', 'packed', 'name']) AS found
          FROM archive_lines WHERE phase = 'list')
    WHERE length(found.size) BETWEEN 1 AND 15 AND length(found.packed) <= 15"""

AUDIT_ARCHIVE_LISTINGS = f"""
SELECT archive_name, count(*) FILTER (NOT is_total) AS n_members,
       coalesce(sum(size) FILTER (NOT is_total), 0)::BIGINT AS size_sum,
       coalesce(sum(packed) FILTER (NOT is_total), 0)::BIGINT AS packed_sum,
       max(size) FILTER (is_total) AS size_total, max(packed) FILTER (is_total) AS packed_total,
       CASE WHEN size_total IS NULL THEN 'unreadable'
            WHEN size_sum = size_total AND packed_sum = packed_total THEN 'ok' ELSE 'mismatch' END AS verdict
FROM (SELECT DISTINCT archive_name FROM archive_lines WHERE phase = 'list')
LEFT JOIN ({_LISTING_ENTRIES}) USING (archive_name) GROUP BY archive_name"""

ARCHIVE_EXTRACTION_PROGRESS = f"""
WITH members AS (
    SELECT archive_name, name, arg_max(size, line_id) AS size
    FROM ({_LISTING_ENTRIES}) WHERE NOT is_total GROUP BY ALL),
extracted AS (
    SELECT line_id, archive_name,
           regexp_extract(line_text, '(?s)Extracting[[:space:]]*(.*?)[[:space:]]*$', 1) AS name
    FROM archive_lines WHERE phase = 'extract' AND regexp_matches(line_text, '^[[:space:]]*Extracting'))
SELECT line_id, archive_name, coalesce(size, 0) AS step_bytes,
       (sum(step_bytes) OVER (PARTITION BY archive_name ORDER BY line_id))::BIGINT AS archive_done,
       (sum(step_bytes) OVER (ORDER BY line_id))::BIGINT AS all_done,
       (SELECT coalesce(sum(size), 0)::BIGINT FROM members m WHERE m.archive_name = extracted.archive_name)
           AS archive_total
FROM extracted LEFT JOIN members USING (archive_name, name)"""
