"""Reference SQL of the analyses, for cross-checking them with DuckDB.

Each constant is one DuckDB statement over the input tables registered as
views under their names (``readings``, ``site_rows``), and states what the
analysis of the same name returns. The statements are written the direct way
(joins, plain windows) so that they check the fused Spark plans. Tests run
both and compare the rows.
"""

def _build_sites(rows: str, keys: str) -> str:
    """One clean record per value of ``keys``, ``channel_id`` among them, from raw site records."""
    return rf"""
WITH collapsed AS (
    SELECT {keys}, max(street) AS street, max(site_id) AS site_id,
           max(direction) AS direction, max(x_rd) AS x_text, max(y_rd) AS y_text
    FROM {rows} WHERE site_id NOT IN ('1160', '1161')
    GROUP BY {keys}
), typed AS (
    SELECT {keys}, street, site_id, direction,
           CASE WHEN regexp_full_match(x_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(x_text AS DOUBLE)) AS INTEGER) END AS x_rd,
           CASE WHEN regexp_full_match(y_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(y_text AS DOUBLE)) AS INTEGER) END AS y_rd
    FROM collapsed
)
SELECT {keys}, street, site_id, direction,
       CAST(CASE site_id WHEN '1156' THEN 134144 WHEN '1157' THEN 134772
                         WHEN '1153' THEN 134944 ELSE x_rd END AS INTEGER) AS x_rd,
       CAST(CASE site_id WHEN '1156' THEN 458090 WHEN '1157' THEN 457492
                         WHEN '1153' THEN 455428 ELSE y_rd END AS INTEGER) AS y_rd
FROM typed
"""


# The clean site dimension.
BUILD_SITES = _build_sites("site_rows", "channel_id")

_SITES = f"sites AS ({BUILD_SITES})"

# Inbound and outbound sides of every site interval, by self-join of the two directions.
_SIDES = f"""
{_SITES},
dims AS (
    SELECT channel_id, site_id, TRY_CAST(direction AS INTEGER) AS dir
    FROM sites WHERE TRY_CAST(direction AS INTEGER) IN (1, 2)
),
joined AS (
    SELECT d.site_id, r.epoch_s, d.dir, r.intensity, r.date_text, r.slot
    FROM readings r JOIN dims d ON r.channel_id = d.channel_id
),
inbound AS (
    SELECT site_id, epoch_s, max(date_text) AS date_text, max(slot) AS slot,
           CAST(sum(intensity) AS BIGINT) AS total
    FROM joined WHERE dir = 1 GROUP BY site_id, epoch_s
),
outbound AS (
    SELECT site_id, epoch_s, max(date_text) AS date_text, max(slot) AS slot,
           CAST(sum(intensity) AS BIGINT) AS total
    FROM joined WHERE dir = 2 GROUP BY site_id, epoch_s
)"""

_FLOW = f"""
{_SIDES},
flow AS (
    SELECT i.site_id, i.date_text, i.slot, i.epoch_s, i.total AS inflow, o.total AS outflow,
           i.total - o.total AS net_flow, i.total + o.total AS volume
    FROM inbound i JOIN outbound o ON i.site_id = o.site_id AND i.epoch_s = o.epoch_s
)"""

SITE_FLOW = f"WITH {_FLOW} SELECT * FROM flow"

ONE_SIDED_INTERVALS = f"""
WITH {_SIDES}
SELECT coalesce(i.site_id, o.site_id) AS site_id, coalesce(i.epoch_s, o.epoch_s) AS epoch_s,
       CASE WHEN i.site_id IS NULL THEN 'out' ELSE 'in' END AS side,
       coalesce(i.total, o.total) AS total
FROM inbound i FULL OUTER JOIN outbound o ON i.site_id = o.site_id AND i.epoch_s = o.epoch_s
WHERE i.site_id IS NULL OR o.site_id IS NULL
"""

_NETWORK = f"""
{_FLOW},
network AS (
    SELECT epoch_s, max(date_text) AS date_text, max(slot) AS slot,
           CAST(sum(net_flow) AS BIGINT) AS net_flow, CAST(sum(volume) AS BIGINT) AS volume
    FROM flow GROUP BY epoch_s
)"""

OVERALL_BALANCE = f"""
WITH {_NETWORK}
SELECT epoch_s, date_text, slot, net_flow, volume,
       CAST(sum(net_flow) OVER (ORDER BY epoch_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM network
"""

_DAILY = f"""
{_NETWORK},
daily AS (
    SELECT epoch_s, date_text, slot, net_flow, volume,
           CAST(sum(net_flow) OVER (PARTITION BY date_text ORDER BY epoch_s
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
    FROM network
)"""

DAILY_BALANCE = f"WITH {_DAILY} SELECT * FROM daily"

DAILY_BALANCE_EXTREMES = f"""
WITH {_DAILY},
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY date_text ORDER BY balance DESC, epoch_s) AS hi,
           row_number() OVER (PARTITION BY date_text ORDER BY balance ASC, epoch_s) AS lo,
           row_number() OVER (PARTITION BY date_text ORDER BY epoch_s DESC) AS last
    FROM daily
)
SELECT date_text,
       max(CASE WHEN hi = 1 THEN balance END) AS max_balance,
       max(CASE WHEN hi = 1 THEN slot END) AS max_slot,
       max(CASE WHEN lo = 1 THEN balance END) AS min_balance,
       max(CASE WHEN lo = 1 THEN slot END) AS min_slot,
       max(CASE WHEN last = 1 THEN balance END) AS end_balance
FROM ranked GROUP BY date_text
"""

NETWORK_PROFILE = f"""
WITH {_DAILY}
SELECT slot, avg(net_flow) AS mean_net, min(net_flow) AS min_net, max(net_flow) AS max_net,
       avg(balance) AS mean_balance, max(epoch_s) AS last_epoch_s
FROM daily GROUP BY slot ORDER BY last_epoch_s, slot
"""

ALL_SITE_PROFILES = f"""
WITH {_FLOW}
SELECT site_id, slot, avg(net_flow) AS mean_net, avg(inflow) AS mean_in,
       0.0 - avg(outflow) AS neg_mean_out, max(epoch_s) AS last_epoch_s
FROM flow GROUP BY site_id, slot
"""

SITE_PROFILE = f"""
WITH {_FLOW}
SELECT slot, avg(net_flow) AS mean_net, avg(inflow) AS mean_in,
       0.0 - avg(outflow) AS neg_mean_out, max(epoch_s) AS last_epoch_s
FROM flow WHERE site_id = '1165' GROUP BY slot ORDER BY last_epoch_s, slot
"""

SLOT_SITE_FLOW = f"""
WITH {_FLOW}
SELECT slot, site_id, avg(net_flow) AS mean_net FROM flow GROUP BY slot, site_id
"""

LIST_SLOTS = f"WITH {_FLOW} SELECT DISTINCT slot FROM flow"

DAILY_SITE_VOLUME = f"""
WITH {_FLOW}
SELECT site_id, date_text, CAST(sum(inflow) AS BIGINT) AS inflow, CAST(sum(outflow) AS BIGINT) AS outflow,
       CAST(sum(net_flow) AS BIGINT) AS net_flow, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS intervals
FROM flow GROUP BY site_id, date_text
"""

BUSIEST_SITES_BY_VOLUME = f"""
WITH {_FLOW},
per_site AS (SELECT site_id, CAST(sum(volume) AS BIGINT) AS volume FROM flow GROUP BY site_id)
SELECT site_id, volume,
       CAST(row_number() OVER (ORDER BY volume DESC, site_id) AS INTEGER) AS position
FROM per_site ORDER BY volume DESC, site_id LIMIT 10
"""

UNMATCHED_CHANNELS = f"""
WITH {_SITES},
per_channel AS (
    SELECT channel_id, count(*) AS rows, CAST(sum(intensity) AS BIGINT) AS intensity_sum
    FROM readings GROUP BY channel_id
)
SELECT p.channel_id,
       CASE WHEN s.channel_id IS NULL THEN 'no_site' ELSE 'bad_direction' END AS reason,
       p.rows, p.intensity_sum
FROM per_channel p LEFT JOIN sites s ON p.channel_id = s.channel_id
WHERE s.channel_id IS NULL OR TRY_CAST(s.direction AS INTEGER) IS NULL
   OR TRY_CAST(s.direction AS INTEGER) NOT IN (1, 2)
"""

_TOTALS = """
totals AS (
    SELECT channel_id, epoch_s, max(date_text) AS date_text, max(slot) AS slot,
           CAST(sum(intensity) AS BIGINT) AS total
    FROM readings GROUP BY channel_id, epoch_s
)"""

INTERVAL_TOTALS = f"WITH {_TOTALS} SELECT * FROM totals"

PEAK_INTENSITY = f"""
WITH {_TOTALS},
maxima AS (SELECT channel_id, max(total) AS peak FROM totals WHERE total > 0 GROUP BY channel_id)
SELECT t.channel_id, t.epoch_s, t.date_text, t.slot, m.peak
FROM totals t JOIN maxima m ON t.channel_id = m.channel_id AND t.total = m.peak
"""

MONTHLY_PEAK_INTENSITY = f"""
WITH {_TOTALS},
monthly AS (
    SELECT *, strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month
    FROM totals WHERE total > 0
),
maxima AS (SELECT channel_id, month, max(total) AS peak FROM monthly GROUP BY channel_id, month)
SELECT t.channel_id, t.month, t.epoch_s, t.date_text, t.slot, m.peak
FROM monthly t JOIN maxima m ON t.channel_id = m.channel_id AND t.month = m.month AND t.total = m.peak
"""

CHANNEL_PEAK_RANKING = f"""
WITH {_TOTALS},
maxima AS (SELECT channel_id, max(total) AS peak FROM totals WHERE total > 0 GROUP BY channel_id)
SELECT channel_id, peak, CAST(row_number() OVER (ORDER BY peak DESC, channel_id) AS INTEGER) AS position
FROM maxima
"""

_RUSH_TOTALS = """
rush_totals AS (
    SELECT channel_id, epoch_s,
           CASE WHEN max(slot) IN ('08:00','08:15','08:30','08:45','09:00','09:15','09:30','09:45','10:00')
                THEN 'morning' ELSE 'evening' END AS period,
           strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month,
           CAST(sum(intensity) AS BIGINT) AS total
    FROM readings
    WHERE slot IN ('08:00','08:15','08:30','08:45','09:00','09:15','09:30','09:45','10:00',
                   '17:00','17:15','17:30','17:45','18:00','18:15','18:30','18:45','19:00')
    GROUP BY channel_id, epoch_s
),
keyed AS (
    SELECT *, regexp_extract(channel_id, '(?s)^(.*)-([12])$', 1) AS site_id,
           regexp_extract(channel_id, '(?s)^(.*)-([12])$', 2) AS dir
    FROM rush_totals WHERE regexp_matches(channel_id, '(?s)^(.*)-([12])$')
)"""

CHANNEL_PERIOD_MEANS = f"""
WITH {_RUSH_TOTALS}
SELECT channel_id, period, avg(total) AS mean_total, count(*) AS intervals
FROM rush_totals GROUP BY channel_id, period
"""


def _rush_by(keys: str) -> str:
    extra = f", {keys}" if keys else ""
    on = " AND ".join(["a.site_id = b.site_id"] + [f"a.{k} = b.{k}" for k in keys.split(", ") if k])

    def side(period: str, direction: str, alias: str) -> str:
        return (
            f"(SELECT site_id{extra}, avg(total) AS v FROM keyed "
            f"WHERE period = '{period}' AND dir = '{direction}' GROUP BY site_id{extra}) {alias}"
        )

    return f"""
WITH {_RUSH_TOTALS}
SELECT a.site_id{', ' + ', '.join('a.' + k for k in keys.split(', ')) if keys else ''},
       a.v AS morning_in, b.v AS evening_in, c.v AS morning_out, d.v AS evening_out
FROM {side('morning', '1', 'a')}
JOIN {side('evening', '1', 'b')} ON {on}
JOIN {side('morning', '2', 'c')} ON {on.replace('b.', 'c.')}
JOIN {side('evening', '2', 'd')} ON {on.replace('b.', 'd.')}
"""


RUSH_AVERAGES = _rush_by("")
RUSH_AVERAGES_BY_MONTH = _rush_by("month")

LIST_SITES = f"WITH {_SITES} SELECT DISTINCT site_id FROM sites ORDER BY site_id"

SITES_MISSING_COORDINATES = f"""
WITH {_SITES} SELECT channel_id, site_id, street FROM sites WHERE x_rd IS NULL OR y_rd IS NULL
"""

SITE_RECORD_CONFLICTS = r"""
SELECT channel_id, count(DISTINCT street) AS streets,
       count(DISTINCT (x_rd, y_rd)) AS positions, count(DISTINCT source_file) AS months
FROM site_rows GROUP BY channel_id
HAVING count(DISTINCT street) > 1 OR count(DISTINCT site_id) > 1 OR count(DISTINCT direction) > 1
    OR count(DISTINCT x_rd) > 1 OR count(DISTINCT y_rd) > 1
"""

CLEAN_TEXT_COLUMNS = r"""
SELECT channel_id, source_file,
       regexp_replace(street, '[^\x00-\x7E]', '', 'g') AS street,
       regexp_replace(remark, '[^\x00-\x7E]', '', 'g') AS remark
FROM site_rows
"""

LOAD_SUMMARY = r"""
SELECT min(date_text) AS min_date_text,
       CAST(make_timestamp(min(epoch_s) * 1000000) AS DATE) AS first_date,
       max(intensity) AS max_intensity
FROM readings
"""

PREVIEW_READINGS = r"""
SELECT channel_id, date_text, slot, category, intensity, epoch_s FROM readings
ORDER BY epoch_s, channel_id, category, intensity LIMIT 20
"""

TOP_READINGS = r"""
SELECT CAST(row_number() OVER (ORDER BY intensity DESC, epoch_s, channel_id, category) AS INTEGER) AS position,
       channel_id, date_text, slot, category, intensity, epoch_s
FROM readings ORDER BY intensity DESC, epoch_s, channel_id, category LIMIT 40
"""

CHANNEL_MEAN_RANKING = r"""
WITH means AS (SELECT channel_id, avg(intensity) AS mean_intensity FROM readings GROUP BY channel_id)
SELECT channel_id, mean_intensity,
       CAST(row_number() OVER (ORDER BY mean_intensity DESC, channel_id) AS INTEGER) AS position
FROM means ORDER BY mean_intensity DESC, channel_id LIMIT 34
"""

INTERVAL_COVERAGE = r"""
SELECT channel_id, date_text, count(DISTINCT epoch_s) AS intervals,
       count(DISTINCT epoch_s) / 96.0 AS coverage, count(*) AS rows
FROM readings GROUP BY channel_id, date_text
"""

DUPLICATE_READINGS_REPORT = r"""
SELECT channel_id, date_text, slot, category, intensity, epoch_s, count(*) AS copies
FROM readings GROUP BY ALL HAVING count(*) > 1
"""

READING_FAULT_REPORT = r"""
WITH copies AS (
    SELECT channel_id, date_text, slot, category, intensity, epoch_s, count(*) AS n
    FROM readings GROUP BY ALL
)
SELECT r.channel_id, r.rows, r.negative_rows, r.zero_rows, c.extra_copies, r.intervals, r.max_intensity
FROM (SELECT channel_id, count(*) AS rows,
             count(*) FILTER (WHERE intensity < 0) AS negative_rows,
             count(*) FILTER (WHERE intensity = 0) AS zero_rows,
             count(DISTINCT epoch_s) AS intervals, max(intensity) AS max_intensity
      FROM readings GROUP BY channel_id) r
JOIN (SELECT channel_id, CAST(sum(n - 1) AS BIGINT) AS extra_copies FROM copies GROUP BY channel_id) c
  ON r.channel_id = c.channel_id
"""

CHANNEL_KEY_ANOMALIES = r"""
SELECT channel_id, count(*) AS rows, CAST(sum(intensity) AS BIGINT) AS intensity_sum
FROM readings WHERE NOT regexp_matches(channel_id, '(?s)^(.*)-([12])$')
GROUP BY channel_id
"""

READINGS_FOR_MONTH = r"""
SELECT channel_id, date_text, slot, category, intensity, epoch_s FROM readings
WHERE strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') = '2015-10'
"""

WEEKDAY_PROFILE = f"""
WITH {_NETWORK}
SELECT CASE WHEN dayofweek(CAST(make_timestamp(epoch_s * 1000000) AS DATE)) IN (0, 6)
            THEN 'weekend' ELSE 'weekday' END AS day_type,
       slot, avg(net_flow) AS mean_net, avg(volume) AS mean_volume, count(*) AS days
FROM network GROUP BY ALL
"""

SITE_BUSIEST_SLOT = f"""
WITH {_FLOW},
means AS (SELECT site_id, slot, avg(volume) AS mean_volume, count(*) AS intervals FROM flow GROUP BY site_id, slot)
SELECT site_id, slot, mean_volume, intervals FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY mean_volume DESC, slot) AS n FROM means
) WHERE n = 1
"""

# The counts table read back from storage: exactly the stored rows.
STORED_COUNTS = r"""
SELECT channel_id, date_text, slot, category, intensity, epoch_s FROM readings
"""

# The peaks saved once with overwrite and once with append: every row twice.
SAVED_PEAKS_TWICE = f"""
SELECT * FROM ({PEAK_INTENSITY})
UNION ALL
SELECT * FROM ({PEAK_INTENSITY})
"""

# Runs of missing quarter hours between neighbouring reported intervals of a channel.
CHANNEL_GAP_REPORT = r"""
WITH present AS (SELECT DISTINCT channel_id, epoch_s FROM readings),
steps AS (
    SELECT channel_id, epoch_s,
           lead(epoch_s) OVER (PARTITION BY channel_id ORDER BY epoch_s) AS next_s
    FROM present
)
SELECT channel_id,
       epoch_s + 900 AS start_epoch_s,
       next_s - 900 AS end_epoch_s,
       (next_s - epoch_s) // 900 - 1 AS missing_intervals,
       strftime(epoch_ms((epoch_s + 900) * 1000), '%d-%m-%y') AS start_date_text,
       strftime(epoch_ms((epoch_s + 900) * 1000), '%H:%M') AS start_slot
FROM steps WHERE next_s - epoch_s > 900
"""

# Each site day's inbound share of volume against the site's share over all its days.
SITE_DIRECTION_IMBALANCE = f"""
WITH daily AS ({DAILY_SITE_VOLUME}),
shares AS (
    SELECT site_id, date_text, inflow, outflow, volume,
           CASE WHEN volume > 0 THEN inflow / volume END AS inbound_share,
           CASE WHEN sum(volume) OVER (PARTITION BY site_id) > 0
                THEN sum(inflow) OVER (PARTITION BY site_id) / sum(volume) OVER (PARTITION BY site_id)
           END AS usual_share
    FROM daily
)
SELECT site_id, date_text, inflow, outflow, volume, inbound_share, usual_share,
       inbound_share - usual_share AS deviation,
       coalesce(abs(inbound_share - usual_share) > 0.2, false) AS unusual
FROM shares
"""

# Each site's monthly volume per vehicle category, fault values left out, with its share.
SITE_CATEGORY_MIX = f"""
WITH {_SITES},
dims AS (
    SELECT channel_id, site_id FROM sites WHERE TRY_CAST(direction AS INTEGER) IN (1, 2)
),
mix AS (
    SELECT d.site_id, strftime(make_timestamp(r.epoch_s * 1000000), '%Y-%m') AS month, r.category,
           CAST(sum(r.intensity) AS BIGINT) AS volume
    FROM readings r JOIN dims d ON r.channel_id = d.channel_id
    WHERE r.intensity >= 0
    GROUP BY 1, 2, 3
)
SELECT site_id, month, category, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY site_id, month) > 0
            THEN volume / sum(volume) OVER (PARTITION BY site_id, month) END AS share
FROM mix
"""

# Maximal runs of consecutive zero-total intervals per channel, a day long or longer.
STUCK_CHANNEL_REPORT = r"""
WITH totals AS (
    SELECT channel_id, epoch_s, sum(intensity) AS total FROM readings GROUP BY channel_id, epoch_s
),
zeros AS (
    SELECT channel_id, epoch_s // 900 AS q,
           epoch_s // 900 - row_number() OVER (PARTITION BY channel_id ORDER BY epoch_s) AS island
    FROM totals WHERE total = 0
),
runs AS (
    SELECT channel_id, min(q) AS first_q, max(q) AS last_q, count(*) AS intervals
    FROM zeros GROUP BY channel_id, island
)
SELECT channel_id, first_q * 900 AS start_epoch_s, last_q * 900 AS end_epoch_s, intervals,
       strftime(epoch_ms(first_q * 900 * 1000), '%d-%m-%y') AS start_date_text,
       strftime(epoch_ms(first_q * 900 * 1000), '%H:%M') AS start_slot
FROM runs WHERE intervals >= 96
"""

# A month's record is the last one before it, if the next one after it says the same.
_RECORD = ("street", "site_id", "direction", "x_rd", "y_rd")
FLOW_WITH_VALID_RECORDS = rf"""
WITH dated AS (
    SELECT *, regexp_extract(source_file, '_(\d{{4}})_', 1) || '-' || lpad(CAST(list_position(
        ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
        lower(regexp_extract(source_file, '_\d{{4}}_([A-Za-z]{{3}})', 1))) AS VARCHAR), 2, '0') AS month
    FROM site_rows
), monthly AS ({_build_sites("dated", "channel_id, month")}),
counted AS (
    SELECT channel_id, epoch_s, intensity, strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month FROM readings
), sides AS (
    SELECT m.channel_id, m.month,
           (SELECT max(month) FROM monthly q WHERE q.channel_id = m.channel_id AND q.month <= m.month) AS before,
           (SELECT min(month) FROM monthly q WHERE q.channel_id = m.channel_id AND q.month >= m.month) AS after
    FROM (SELECT DISTINCT channel_id, month FROM counted) m
), valid AS (
    SELECT s.channel_id, s.month, b.street, b.site_id, b.x_rd, b.y_rd, TRY_CAST(b.direction AS INTEGER) AS dir
    FROM sides s JOIN monthly b ON b.channel_id = s.channel_id AND b.month = s.before
                 JOIN monthly a ON a.channel_id = s.channel_id AND a.month = s.after
    WHERE {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _RECORD)}
), joined AS (
    SELECT v.*, c.epoch_s, c.intensity FROM counted c JOIN valid v ON c.channel_id = v.channel_id AND c.month = v.month
), inbound AS (
    SELECT site_id, epoch_s, CAST(sum(intensity) AS BIGINT) AS total,
           arg_min({{'street': street, 'x': x_rd, 'y': y_rd}}, channel_id) AS record
    FROM joined WHERE dir = 1 GROUP BY site_id, epoch_s
), outbound AS (
    SELECT site_id, epoch_s, CAST(sum(intensity) AS BIGINT) AS total FROM joined WHERE dir = 2 GROUP BY site_id, epoch_s
)
SELECT i.site_id, i.epoch_s, i.record.street AS street, i.record.x AS x_rd, i.record.y AS y_rd,
       i.total AS inflow, o.total AS outflow, i.total - o.total AS net_flow, i.total + o.total AS volume
FROM inbound i JOIN outbound o ON i.site_id = o.site_id AND i.epoch_s = o.epoch_s
"""

NEAREST_COUNTERS = f"""
WITH {_SITES},
measured AS (
    SELECT p.point_id, s.site_id, sqrt((s.x_rd - p.x_rd) * (s.x_rd - p.x_rd) + (s.y_rd - p.y_rd) * (s.y_rd - p.y_rd)) AS distance_m
    FROM grid_points p, sites s
    WHERE s.channel_id = s.site_id || '-1' AND s.x_rd IS NOT NULL AND s.y_rd IS NOT NULL AND isfinite(p.x_rd) AND isfinite(p.y_rd)
)
SELECT point_id, CAST(row_number() OVER (PARTITION BY point_id ORDER BY distance_m, site_id) AS INTEGER) AS rank, site_id, distance_m
FROM measured QUALIFY rank <= 3
"""

SILENT_COUNTERS = r"""
WITH times AS (SELECT DISTINCT channel_id, epoch_s FROM readings),
next AS (SELECT *, lead(epoch_s) OVER (PARTITION BY channel_id ORDER BY epoch_s) AS resumed_at FROM times)
SELECT channel_id, epoch_s AS silent_since, resumed_at FROM next
WHERE coalesce(resumed_at, (SELECT max(epoch_s) FROM readings)) - epoch_s > 21600
"""

AVERAGE_DAILY_TRAFFIC = f"""
WITH {_TOTALS},
span AS (SELECT channel_id, min(epoch_s) AS first, max(epoch_s) AS last FROM totals GROUP BY channel_id),
series AS (SELECT channel_id, unnest(generate_series(first, last, 900)) AS epoch_s FROM span),
filled AS (
    SELECT s.channel_id, s.epoch_s, t.total IS NULL AS estimated, coalesce(t.total,
           (SELECT avg(u.total) FROM totals u WHERE u.channel_id = s.channel_id AND (u.epoch_s - s.epoch_s) % 604800 = 0),
           (SELECT avg(u.total) FROM totals u WHERE u.channel_id = s.channel_id AND (u.epoch_s - s.epoch_s) % 86400 = 0)) AS total
    FROM series s LEFT JOIN totals t ON t.channel_id = s.channel_id AND t.epoch_s = s.epoch_s
),
days AS (
    SELECT channel_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, sum(total) AS traffic, count(*) AS rows,
           count(*) FILTER (estimated) AS estimated
    FROM filled WHERE total IS NOT NULL GROUP BY ALL HAVING count(*) = 96
)
SELECT channel_id, strftime(day, '%Y-%m') AS month, count(*) AS days, avg(traffic) AS daily_mean,
       avg(traffic) FILTER (isodow(day) <= 5) AS workday_mean, sum(estimated) / sum(rows) AS estimated_share
FROM days GROUP BY ALL
"""

UNUSUAL_DAYS = f"""
WITH {_FLOW},
dated AS (SELECT site_id, epoch_s, volume, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date FROM flow),
compared AS (
    SELECT a.site_id, a.date, a.epoch_s, a.volume, avg(b.volume) AS usual
    FROM dated a JOIN dated b ON a.site_id = b.site_id AND a.date != b.date AND (a.epoch_s - b.epoch_s) % 604800 = 0
    GROUP BY ALL
),
days AS (
    SELECT site_id, date, count(*) AS intervals, sum(volume) / sum(usual) AS relative_volume, sum(abs(volume - usual)) / sum(usual) AS deviation
    FROM compared GROUP BY site_id, date HAVING sum(usual) > 0
)
SELECT *, deviation / nullif(median(deviation) OVER (PARTITION BY site_id), 0) AS times_median FROM days
"""


# Median and 90th percentile volume per site from September to November 2015.
VOLUME_QUANTILES_FOR_PERIOD = f"""
WITH {_FLOW}, chosen AS (
    SELECT site_id, volume FROM flow WHERE epoch_s >= 1441065600 AND epoch_s < 1448928000
)
SELECT site_id, count(*) AS rows, quantile_disc(volume, 0.5) AS p50, quantile_disc(volume, 0.9) AS p90
FROM chosen GROUP BY site_id
"""

# The lag at which the inflow of two sites at most 3,000 metres apart correlates best.
SITE_TRAVEL_LAGS = f"""
WITH {_FLOW}, placed AS (
    SELECT site_id, CAST(x_rd AS DOUBLE) AS x, CAST(y_rd AS DOUBLE) AS y
    FROM sites WHERE channel_id = site_id || '-1' AND x_rd IS NOT NULL AND y_rd IS NOT NULL
), lagged AS (
    SELECT a.site_id, b.site_id AS neighbour_id, CAST(lags.lag AS INTEGER) AS lag,
           corr(f.inflow, g.inflow) AS correlation, count(*) AS intervals
    FROM placed a JOIN placed b ON a.site_id < b.site_id AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 9000000
    CROSS JOIN range(-4, 5) lags(lag)
    JOIN flow f ON f.site_id = a.site_id
    JOIN flow g ON g.site_id = b.site_id AND g.epoch_s = f.epoch_s + 900 * lags.lag
    GROUP BY ALL
    HAVING count(*) >= 96 AND min(f.inflow) < max(f.inflow) AND min(g.inflow) < max(g.inflow)
)
SELECT * FROM lagged
QUALIFY row_number() OVER (PARTITION BY site_id, neighbour_id ORDER BY round(correlation, 12) DESC, abs(lag), lag) = 1
"""
