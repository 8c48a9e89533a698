"""SQL statements of what the jobs in :mod:`hirescope.plans.jobs` return, in DuckDB's dialect.

Each constant states what one job returns, over the tables registered as views
under their own names (``postings``, ``posting_updates``, ``agencies``,
``title_codes``). They are written from the job descriptions, not from the
Spark code, and the tests compare every job with its SQL. Dialect notes:
DuckDB's one-argument ``trim`` also strips no-break spaces, so ``trim(x, ' ')``
is used; ``regexp_replace`` needs ``'g'`` to replace every match; RE2 has no
look-ahead, so "not followed by a digit" is written as a group.
"""

# The analysis table: cleaned, typed and feature-enriched postings, one row per raw row.
ANALYSIS_ROWS = r"""
typed AS (
  SELECT
    job_id,
    nullif(trim(agency, ' '), '') AS agency,
    nullif(trim(posting_type, ' '), '') AS posting_type,
    num_of_positions,
    nullif(trim(business_title, ' '), '') AS business_title,
    civil_service_title, title_classification, title_code_no, level,
    coalesce(nullif(trim(job_category, ' '), ''), 'Unspecified') AS job_category,
    full_time_part_time_indicator, career_level,
    CASE WHEN isfinite(f) THEN f END AS salary_range_from,
    CASE WHEN isfinite(t) THEN t END AS salary_range_to,
    nullif(trim(salary_frequency, ' '), '') AS salary_frequency,
    work_location, division_work_unit, job_description, minimum_qual_requirements,
    preferred_skills, additional_information, to_apply, hours_shift, work_location_1,
    recruitment_contact, residency_requirement,
    TRY_CAST(regexp_extract(posting_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS posting_date,
    TRY_CAST(regexp_extract(post_until, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS post_until,
    TRY_CAST(regexp_extract(posting_updated, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS posting_updated,
    TRY_CAST(regexp_extract(process_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS process_date
  FROM (
    SELECT *,
      TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
      TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t
    FROM postings
  )
),
factored AS (
  SELECT *,
    CASE
      WHEN contains(lower(salary_frequency), 'hour') THEN 2080.0
      WHEN contains(lower(salary_frequency), 'day') OR contains(lower(salary_frequency), 'daily') THEN 260.0
      ELSE 1.0
    END AS factor
  FROM typed
),
annual AS (
  SELECT * EXCLUDE (factor),
    salary_range_from * factor AS salary_annual_from,
    salary_range_to * factor AS salary_annual_to
  FROM factored
),
analysis AS (
  SELECT *,
    (salary_annual_from + salary_annual_to) / 2.0 AS salary_mid_annual,
    CASE
      WHEN regexp_matches(lower(minimum_qual_requirements), 'ph\.?d|doctorate|doctoral') THEN 'PhD'
      WHEN regexp_matches(lower(minimum_qual_requirements), 'master[''\\]?s|m\.b\.a|m\.s\.|graduate degree') THEN 'Master'
      WHEN regexp_matches(lower(minimum_qual_requirements), 'baccalaureate|bachelor|four.?year college|college degree') THEN 'Bachelor'
      WHEN regexp_matches(lower(minimum_qual_requirements), 'associate|60 semester credit') THEN 'Associate'
      WHEN regexp_matches(lower(minimum_qual_requirements), 'high school|h\.?s\.|ged|equivalent') THEN 'High School'
      ELSE 'Unspecified'
    END AS degree_level,
    CAST(year(posting_date) AS INTEGER) AS posting_year,
    CAST(month(posting_date) AS INTEGER) AS posting_month,
    'Q' || CAST(quarter(posting_date) AS VARCHAR) AS posting_quarter,
    CAST(date_diff('day', posting_date, (SELECT max(posting_date) FROM typed)) AS INTEGER) AS days_since_posted,
    CASE
      WHEN (salary_annual_from + salary_annual_to) / 2.0 IS NULL THEN 'Unknown'
      WHEN (salary_annual_from + salary_annual_to) / 2.0 >= 150000 THEN 'Executive Level'
      WHEN (salary_annual_from + salary_annual_to) / 2.0 >= 100000 THEN 'Director Level'
      WHEN (salary_annual_from + salary_annual_to) / 2.0 >= 70000 THEN 'Senior Level'
      WHEN (salary_annual_from + salary_annual_to) / 2.0 >= 40000 THEN 'Mid Level'
      ELSE 'Entry Level'
    END AS salary_band,
    CAST(CASE upper(full_time_part_time_indicator) WHEN 'F' THEN 1 WHEN 'P' THEN 0 END AS INTEGER) AS is_full_time
  FROM annual
),
salaried AS (
  SELECT * FROM analysis WHERE salary_mid_annual > 0 AND isfinite(salary_mid_annual)
)
"""

# Preferred skills as one row per mention, with the salaried row's pay.
_SKILL_SPLIT = r"""
    list_filter(
      list_transform(
        regexp_split_to_array(lower(preferred_skills), '[,;•·\n\r]'),
        lambda x: trim(x, ' ')),
      lambda x: length(x) BETWEEN 4 AND 60)
"""

ANALYSIS_TABLE = "WITH " + ANALYSIS_ROWS + " SELECT * FROM analysis"

SALARIED_ANALYSIS_TABLE = "WITH " + ANALYSIS_ROWS + " SELECT * FROM salaried"

CLEAN_STRINGS = r"""
SELECT job_id,
  nullif(trim(agency, ' '), '') AS agency,
  nullif(trim(business_title, ' '), '') AS business_title,
  nullif(trim(job_category, ' '), '') AS job_category,
  nullif(trim(salary_frequency, ' '), '') AS salary_frequency,
  nullif(trim(posting_type, ' '), '') AS posting_type,
  nullif(trim(civil_service_title, ' '), '') AS civil_service_title,
  nullif(trim(work_location, ' '), '') AS work_location
FROM postings
"""

PARSE_MONEY = r"""
SELECT job_id,
  CASE WHEN isfinite(f) THEN f END AS salary_range_from,
  CASE WHEN isfinite(t) THEN t END AS salary_range_to
FROM (
  SELECT job_id,
    TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
    TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t
  FROM postings
)
"""

PARSE_DATES = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_id, posting_date, post_until, posting_updated, process_date FROM typed
"""

PARSE_POSITIONS = r"""
SELECT job_id, num_of_positions,
  TRY_CAST(nullif(regexp_replace(num_of_positions, '[^0-9]', '', 'g'), '') AS INTEGER) AS num_positions
FROM postings
"""

FILL_CATEGORY = r"""
SELECT job_id, coalesce(nullif(trim(job_category, ' '), ''), 'Unspecified') AS job_category
FROM postings
"""

DROP_UNUSED_COLUMNS = r"""
SELECT * EXCLUDE (minimum_qual_requirements, preferred_skills, job_description,
  additional_information, to_apply, recruitment_contact, residency_requirement,
  work_location_1, division_work_unit)
FROM postings
"""

ANNUALIZE_SALARY = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_id, salary_frequency, salary_annual_from, salary_annual_to, salary_mid_annual FROM analysis
"""

DEGREE_LEVEL = "WITH " + ANALYSIS_ROWS + " SELECT job_id, degree_level FROM analysis"

TEMPORAL_FEATURES = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_id, posting_date, posting_year, posting_month, posting_quarter, days_since_posted FROM analysis
"""

SALARY_BAND = "WITH " + ANALYSIS_ROWS + " SELECT job_id, salary_mid_annual, salary_band FROM analysis"

FULL_TIME_FLAG = "WITH " + ANALYSIS_ROWS + " SELECT job_id, is_full_time FROM analysis"

TABLE_SHAPE = "SELECT count(*) AS row_count, CAST(30 AS INTEGER) AS column_count FROM postings"

SALARY_FREQUENCY_VALUES = "SELECT DISTINCT salary_frequency FROM postings"

DISTINCT_COUNTS = r"""
SELECT 'posting_type' AS column_name, count(DISTINCT coalesce(posting_type, chr(0) || 'null')) AS distinct_count FROM postings
UNION ALL SELECT 'salary_frequency', count(DISTINCT coalesce(salary_frequency, chr(0) || 'null')) FROM postings
UNION ALL SELECT 'full_time_part_time_indicator', count(DISTINCT coalesce(full_time_part_time_indicator, chr(0) || 'null')) FROM postings
UNION ALL SELECT 'job_category', count(DISTINCT coalesce(job_category, chr(0) || 'null')) FROM postings
"""

TOP_CATEGORIES = r"""
SELECT job_category, count(*) AS posting_count
FROM (SELECT coalesce(nullif(trim(job_category, ' '), ''), 'Unspecified') AS job_category FROM postings)
GROUP BY job_category
ORDER BY posting_count DESC, job_category
LIMIT 10
"""

CATEGORY_SALARY_STATS = "WITH " + ANALYSIS_ROWS + r""",
top AS (
  SELECT job_category FROM analysis GROUP BY job_category
  ORDER BY count(*) DESC, job_category LIMIT 10
)
SELECT job_category, avg(salary_mid_annual) AS avg_salary, min(salary_mid_annual) AS min_salary,
  max(salary_mid_annual) AS max_salary, count(*) AS count
FROM salaried WHERE job_category IN (SELECT job_category FROM top)
GROUP BY job_category
"""

DEGREE_SALARY = "WITH " + ANALYSIS_ROWS + r"""
SELECT degree_level, avg(salary_mid_annual) AS avg_salary, count(*) AS count
FROM salaried GROUP BY degree_level
"""

DEGREE_LADDER = "WITH " + ANALYSIS_ROWS + r"""
SELECT degree_level, avg(salary_mid_annual) AS avg_salary, count(*) AS count,
  CAST(CASE degree_level WHEN 'High School' THEN 1 WHEN 'Associate' THEN 2 WHEN 'Bachelor' THEN 3
    WHEN 'Master' THEN 4 WHEN 'PhD' THEN 5 WHEN 'Unspecified' THEN 6 END AS INTEGER) AS ladder_position
FROM salaried GROUP BY degree_level
"""

TOP_POSTING_PER_AGENCY = "WITH " + ANALYSIS_ROWS + r"""
SELECT agency, business_title, salary_mid_annual FROM (
  SELECT agency, business_title, salary_mid_annual,
    row_number() OVER (PARTITION BY agency ORDER BY salary_mid_annual DESC, business_title ASC NULLS LAST) AS rn
  FROM salaried
) WHERE rn = 1
"""

RECENT_AGENCY_SALARY = "WITH " + ANALYSIS_ROWS + r"""
SELECT agency, avg(salary_mid_annual) AS avg_salary, count(*) AS posting_count
FROM salaried
WHERE posting_date >= (SELECT max(posting_date) FROM salaried) - INTERVAL 730 DAY
GROUP BY agency
"""

TOP_AGENCIES_BY_BEST_POSTING = "WITH " + ANALYSIS_ROWS + r"""
SELECT agency, business_title, salary_mid_annual FROM (
  SELECT agency, business_title, salary_mid_annual,
    row_number() OVER (PARTITION BY agency ORDER BY salary_mid_annual DESC, business_title ASC NULLS LAST) AS rn
  FROM salaried
) WHERE rn = 1
ORDER BY salary_mid_annual DESC, agency ASC NULLS LAST LIMIT 15
"""

TOP_AGENCIES_BY_RECENT_SALARY = "WITH " + ANALYSIS_ROWS + r"""
SELECT agency, avg(salary_mid_annual) AS avg_salary, count(*) AS posting_count
FROM salaried
WHERE posting_date >= (SELECT max(posting_date) FROM salaried) - INTERVAL 730 DAY
GROUP BY agency
ORDER BY avg_salary DESC, agency ASC NULLS LAST LIMIT 15
"""

TOP_PAID_SKILLS = "WITH " + ANALYSIS_ROWS + r""",
mentions AS (
  SELECT unnest(""" + _SKILL_SPLIT + r""") AS skill, salary_mid_annual FROM salaried
)
SELECT skill, avg(salary_mid_annual) AS avg_salary, count(*) AS count
FROM mentions GROUP BY skill HAVING count(*) >= 5
ORDER BY avg_salary DESC, skill LIMIT 20
"""

POSTINGS_PER_MONTH = "WITH " + ANALYSIS_ROWS + r"""
SELECT posting_year, posting_month, posting_type, count(*) AS posting_count
FROM analysis WHERE posting_date IS NOT NULL
GROUP BY ALL
"""

SALARY_BAND_BY_CATEGORY = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_category, salary_band, count(*) AS posting_count FROM analysis GROUP BY ALL
"""

AGENCY_CATEGORY_ROLLUP = "WITH " + ANALYSIS_ROWS + r"""
SELECT 'agency_category' AS grouping_level, agency, job_category,
  avg(salary_mid_annual) AS avg_salary, count(*) AS posting_count
FROM salaried GROUP BY agency, job_category
UNION ALL
SELECT 'agency', agency, NULL, avg(salary_mid_annual), count(*) FROM salaried GROUP BY agency
UNION ALL
SELECT 'total', NULL, NULL, avg(salary_mid_annual), count(*) FROM salaried
"""

SALARY_PERCENTILES_BY_CATEGORY = "WITH " + ANALYSIS_ROWS + r""",
ranked AS (
  SELECT job_category, salary_mid_annual,
    row_number() OVER (PARTITION BY job_category ORDER BY salary_mid_annual) AS r,
    count(*) OVER (PARTITION BY job_category) AS n
  FROM salaried
)
SELECT job_category, any_value(n) AS n,
  max(CASE WHEN r = CAST(ceil(50 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS p50,
  max(CASE WHEN r = CAST(ceil(90 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS p90
FROM ranked GROUP BY job_category
"""

SALARY_OUTLIERS_IQR = "WITH " + ANALYSIS_ROWS + r""",
ranked AS (
  SELECT job_category, salary_mid_annual,
    row_number() OVER (PARTITION BY job_category ORDER BY salary_mid_annual) AS r,
    count(*) OVER (PARTITION BY job_category) AS n
  FROM salaried
),
q AS (
  SELECT job_category,
    max(CASE WHEN r = CAST(ceil(25 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS q1,
    max(CASE WHEN r = CAST(ceil(75 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS q3
  FROM ranked GROUP BY job_category
)
SELECT s.job_id, s.posting_type, s.job_category, s.salary_mid_annual, q.q1, q.q3
FROM salaried s JOIN q USING (job_category)
WHERE s.salary_mid_annual < q.q1 - 1.5 * (q.q3 - q.q1) OR s.salary_mid_annual > q.q3 + 1.5 * (q.q3 - q.q1)
"""

POSITIONS_BY_AGENCY = r"""
SELECT agency, count(*) AS posting_count, coalesce(sum(n), 0)::BIGINT AS total_positions,
  count(*) FILTER (WHERE n IS NULL) AS unknown_positions
FROM (
  SELECT nullif(trim(agency, ' '), '') AS agency,
    TRY_CAST(nullif(regexp_replace(num_of_positions, '[^0-9]', '', 'g'), '') AS INTEGER) AS n
  FROM postings
) GROUP BY agency
"""

FULL_TIME_SHARE_BY_CATEGORY = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_category,
  count(*) FILTER (WHERE is_full_time = 1) AS full_time,
  count(*) FILTER (WHERE is_full_time = 0) AS part_time,
  count(*) FILTER (WHERE is_full_time IS NULL) AS unknown,
  CASE WHEN count(is_full_time) > 0
    THEN (count(*) FILTER (WHERE is_full_time = 1)) / CAST(count(is_full_time) AS DOUBLE) END AS full_time_share
FROM analysis GROUP BY job_category
"""

SALARY_HISTOGRAM = "WITH " + ANALYSIS_ROWS + r"""
SELECT CAST(floor(salary_mid_annual / 10000) * 10000 AS DOUBLE) AS bin_start, count(*) AS posting_count
FROM salaried GROUP BY 1
"""

SALARY_YOY_BY_CATEGORY = "WITH " + ANALYSIS_ROWS + r""",
yearly AS (
  SELECT job_category, posting_year, avg(salary_mid_annual) AS avg_salary, count(*) AS posting_count
  FROM salaried WHERE posting_year IS NOT NULL GROUP BY ALL
)
SELECT y.job_category, y.posting_year, y.avg_salary, y.posting_count,
  p.avg_salary AS prev_avg_salary, y.avg_salary / p.avg_salary - 1 AS yoy_change
FROM yearly y LEFT JOIN yearly p
  ON p.job_category = y.job_category AND p.posting_year = y.posting_year - 1
"""

AGENCY_PAY_RANK_IN_CATEGORY = "WITH " + ANALYSIS_ROWS + r""",
per AS (
  SELECT job_category, agency, avg(salary_mid_annual) AS avg_salary, count(*) AS posting_count
  FROM salaried GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY job_category ORDER BY avg_salary DESC) AS INTEGER) AS pay_rank
FROM per
"""

INTERNAL_EXTERNAL_PAY_GAP = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_id, internal_avg, external_avg, external_avg - internal_avg AS gap FROM (
  SELECT job_id,
    avg(salary_mid_annual) FILTER (WHERE posting_type = 'Internal') AS internal_avg,
    avg(salary_mid_annual) FILTER (WHERE posting_type = 'External') AS external_avg
  FROM salaried GROUP BY job_id
) WHERE internal_avg IS NOT NULL AND external_avg IS NOT NULL
"""

SKILL_MENTION_COUNTS = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, """ + _SKILL_SPLIT + r""" AS skills FROM postings
),
m AS (SELECT rid, unnest(skills) AS skill FROM rows)
SELECT skill, count(*) AS mention_count, count(DISTINCT rid) AS posting_count FROM m GROUP BY skill
"""

SKILL_PAIR_COUNTS = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, """ + _SKILL_SPLIT + r""" AS skills FROM postings
),
m AS (SELECT DISTINCT rid, unnest(skills) AS skill FROM rows)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS posting_count
FROM m a JOIN m b ON a.rid = b.rid AND a.skill < b.skill
GROUP BY ALL HAVING count(*) >= 5
"""

SKILL_SALARY_PREMIUM = "WITH " + ANALYSIS_ROWS + r""",
rows AS (
  SELECT row_number() OVER () AS rid, salary_mid_annual, """ + _SKILL_SPLIT + r""" AS skills FROM salaried
),
m AS (SELECT DISTINCT rid, unnest(skills) AS skill FROM rows),
common AS (SELECT skill FROM m GROUP BY skill HAVING count(*) >= 20)
SELECT c.skill,
  count(*) FILTER (WHERE m.rid IS NOT NULL) AS with_count,
  avg(r.salary_mid_annual) FILTER (WHERE m.rid IS NOT NULL) AS with_avg,
  avg(r.salary_mid_annual) FILTER (WHERE m.rid IS NULL) AS without_avg,
  avg(r.salary_mid_annual) FILTER (WHERE m.rid IS NOT NULL)
    - avg(r.salary_mid_annual) FILTER (WHERE m.rid IS NULL) AS premium
FROM common c CROSS JOIN rows r LEFT JOIN m ON m.rid = r.rid AND m.skill = c.skill
GROUP BY c.skill
"""

DESCRIPTION_TERM_DOCUMENT_FREQUENCY = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, regexp_extract_all(lower(job_description), '\p{L}+') AS terms FROM postings
),
t AS (SELECT rid, unnest(terms) AS term FROM rows)
SELECT term, count(DISTINCT rid) AS doc_count, count(*) AS term_count FROM t GROUP BY term
"""

TOP_TERMS_PER_CATEGORY = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid,
    coalesce(nullif(trim(job_category, ' '), ''), 'Unspecified') AS job_category,
    regexp_extract_all(lower(job_description), '\p{L}+') AS terms
  FROM postings
),
t AS (SELECT rid, job_category, unnest(terms) AS term FROM rows),
dfreq AS (SELECT term, count(DISTINCT rid) AS df FROM t GROUP BY term),
tf AS (SELECT job_category, term, count(*) AS tf FROM t GROUP BY ALL),
scored AS (
  SELECT tf.job_category, tf.term, tf.tf * ln((SELECT count(*) FROM postings) / CAST(dfreq.df AS DOUBLE)) AS score
  FROM tf JOIN dfreq USING (term)
)
SELECT job_category, term, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY job_category ORDER BY score DESC, term) AS rank FROM scored
) WHERE rank <= 10
"""

OPEN_POSTINGS_BY_DAY = "WITH " + ANALYSIS_ROWS + r""",
iv AS (
  SELECT DISTINCT job_id, posting_type, posting_date AS s, post_until AS e FROM typed
  WHERE posting_date IS NOT NULL AND post_until IS NOT NULL AND posting_date <= post_until
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(s) FROM iv), (SELECT max(e) FROM iv), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT d.day, count(DISTINCT (iv.job_id, iv.posting_type)) FILTER (WHERE iv.s IS NOT NULL) AS open_postings
FROM days d LEFT JOIN iv ON d.day BETWEEN iv.s AND iv.e
GROUP BY d.day
"""

ROLLING_90DAY_AGENCY_POSTINGS = "WITH " + ANALYSIS_ROWS + r""",
daily AS (
  SELECT agency, posting_date AS posting_day, count(*) AS postings_on_day
  FROM analysis WHERE posting_date IS NOT NULL GROUP BY ALL
)
SELECT a.agency, a.posting_day, a.postings_on_day,
  (SELECT sum(b.postings_on_day) FROM daily b
   WHERE b.agency IS NOT DISTINCT FROM a.agency
     AND b.posting_day BETWEEN a.posting_day - INTERVAL 89 DAY AND a.posting_day)::BIGINT AS postings_90d
FROM daily a
"""

AGENCY_NAME_RESOLUTION = r"""
WITH spellings AS (
  SELECT agency AS raw_agency, count(*) AS row_count,
    nullif(upper(trim(regexp_replace(agency, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')), '') AS norm
  FROM postings GROUP BY agency
),
names AS (
  SELECT upper(trim(regexp_replace(agency_name, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')) AS norm,
    count(DISTINCT agency_id) AS n, min(agency_id) AS id
  FROM agencies GROUP BY 1
),
aliases AS (
  SELECT upper(trim(regexp_replace(alias, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')) AS norm,
    count(DISTINCT agency_id) AS n, min(agency_id) AS id
  FROM (SELECT agency_id, unnest(aliases) AS alias FROM agencies) GROUP BY 1
)
SELECT s.raw_agency, s.row_count,
  CASE WHEN nm.n = 1 THEN 'name' WHEN nm.n >= 2 THEN 'ambiguous'
       WHEN al.n = 1 THEN 'alias' WHEN al.n >= 2 THEN 'ambiguous' ELSE 'none' END AS match_type,
  CASE WHEN nm.n = 1 THEN nm.id WHEN nm.n IS NULL AND al.n = 1 THEN al.id END AS agency_id
FROM spellings s LEFT JOIN names nm ON nm.norm = s.norm LEFT JOIN aliases al ON al.norm = s.norm
"""

TITLE_PAY_OUTLIERS = "WITH " + ANALYSIS_ROWS + r"""
SELECT s.job_id, s.posting_type, trim(s.title_code_no, ' ') AS title_code_no, s.salary_mid_annual,
  t.pay_floor, t.pay_ceiling,
  CASE WHEN s.salary_mid_annual < t.pay_floor THEN 'below' ELSE 'above' END AS direction
FROM salaried s JOIN title_codes t ON t.title_code = trim(s.title_code_no, ' ')
WHERE s.salary_mid_annual < t.pay_floor OR (t.pay_ceiling IS NOT NULL AND s.salary_mid_annual > t.pay_ceiling)
"""

TITLE_CODES_WITHOUT_POSTINGS = r"""
SELECT title_code, title_name FROM title_codes
WHERE title_code NOT IN (SELECT trim(title_code_no, ' ') FROM postings WHERE title_code_no IS NOT NULL)
"""

DUPLICATE_POSTING_GROUPS = r"""
SELECT *, count(*) AS copies FROM postings GROUP BY ALL HAVING count(*) >= 2
"""

_CHECKS = r"""
  list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(job_id, '[0-9]{1,18}'), false) THEN 'bad_job_id' END,
    CASE WHEN NOT coalesce(lo > 0 AND hi > 0, false) THEN 'bad_salary' END,
    CASE WHEN coalesce(lo > hi, false) THEN 'inverted_salary' END,
    CASE WHEN NOT coalesce(lower(trim(salary_frequency, ' ')) IN ('annual', 'hourly', 'daily'), false) THEN 'bad_frequency' END,
    CASE WHEN TRY_CAST(regexp_extract(posting_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) IS NULL THEN 'bad_posting_date' END
  ], lambda x: x IS NOT NULL)
"""

_CHECKED = r"""
checked AS (
  SELECT * EXCLUDE (lo, hi, f, t), """ + _CHECKS + r""" AS reasons FROM (
    SELECT *,
      CASE WHEN isfinite(f) THEN f END AS lo,
      CASE WHEN isfinite(t) THEN t END AS hi
    FROM (
      SELECT *,
        TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
        TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t
      FROM postings
    )
  )
)
"""

POSTING_QUARANTINE = "WITH " + _CHECKED + " SELECT * FROM checked WHERE len(reasons) > 0"

VALID_POSTINGS = "WITH " + _CHECKED + " SELECT * EXCLUDE (reasons) FROM checked WHERE len(reasons) = 0"

# Final tie-break between records equal on every ranking key: the SHA-256 of
# the record in a canonical form (each value as its UTF-8 byte length, ':' and
# the value, or '~' for NULL, joined by '|').
_RECORD_HASH = "sha256(concat_ws('|', " + ", ".join(
    f"coalesce(CAST(strlen({c}) AS VARCHAR) || ':' || {c}, '~')"
    for c in [
        "job_id", "agency", "posting_type", "num_of_positions", "business_title",
        "civil_service_title", "title_classification", "title_code_no", "level", "job_category",
        "full_time_part_time_indicator", "career_level", "salary_range_from", "salary_range_to",
        "salary_frequency", "work_location", "division_work_unit", "job_description",
        "minimum_qual_requirements", "preferred_skills", "additional_information", "to_apply",
        "hours_shift", "work_location_1", "recruitment_contact", "residency_requirement",
        "posting_date", "post_until", "posting_updated", "process_date",
    ]
) + "))"
_RECORD_ORDER = "h DESC"

# Records of both tables in winner order (see current_postings_merge).
_RECORDS = r"""
records AS (
  SELECT *, 0 AS feed, CAST(NULL AS TIMESTAMPTZ) AS received_at FROM postings
  UNION ALL
  SELECT * EXCLUDE (received_at), 1 AS feed, received_at FROM posting_updates
),
keyed AS (
  SELECT *,
    TRY_STRPTIME(substr(posting_updated, 1, 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS ts,
    TRY_STRPTIME(substr(process_date, 1, 19), '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS pts,
    """ + _RECORD_HASH + r""" AS h
  FROM records
)
"""

CURRENT_POSTINGS_MERGE = "WITH " + _RECORDS + r"""
SELECT * EXCLUDE (feed, received_at, ts, pts, h, rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY job_id, posting_type
    ORDER BY ts DESC NULLS LAST, pts DESC NULLS LAST, feed DESC, received_at DESC NULLS LAST,
      """ + _RECORD_ORDER + """) AS rn
  FROM keyed
) WHERE rn = 1
"""

STALE_UPDATES = "WITH " + _RECORDS + r""",
latest AS (
  SELECT job_id, posting_type, max(ts) AS current_time FROM keyed WHERE feed = 0 GROUP BY ALL
)
SELECT k.job_id, k.posting_type, k.ts AS update_time, l.current_time, k.received_at
FROM keyed k JOIN latest l
  ON l.job_id = k.job_id AND l.posting_type IS NOT DISTINCT FROM k.posting_type
WHERE k.feed = 1 AND k.ts < l.current_time
"""

LATE_UPDATE_REPORT = r"""
WITH d AS (
  SELECT TRY_CAST(regexp_extract(process_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS process_date,
    received_at FROM posting_updates
),
x AS (
  SELECT process_date,
    (epoch(received_at) - epoch(CAST(process_date AS TIMESTAMP))) / 3600.0 AS delay_hours
  FROM d
)
SELECT process_date, count(*) AS records, count(*) FILTER (WHERE delay_hours > 48) AS late_records,
  max(delay_hours) AS max_delay_hours
FROM x GROUP BY process_date
"""

MISSING_COUNTS = r"""
UNPIVOT (
  SELECT
""" + ",\n".join(
    f"    count(*) FILTER (WHERE {c} IS NULL OR trim(CAST({c} AS VARCHAR), ' ') = '') AS {c}"
    for c in [
        "job_id", "agency", "posting_type", "num_of_positions", "business_title",
        "civil_service_title", "title_classification", "title_code_no", "level", "job_category",
        "full_time_part_time_indicator", "career_level", "salary_range_from", "salary_range_to",
        "salary_frequency", "work_location", "division_work_unit", "job_description",
        "minimum_qual_requirements", "preferred_skills", "additional_information", "to_apply",
        "hours_shift", "work_location_1", "recruitment_contact", "residency_requirement",
        "posting_date", "post_until", "posting_updated", "process_date",
    ]
) + r"""
  FROM postings
) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
"""

# The streaming upsert ends in exactly the batch merge's table.
CURRENT_POSTINGS_STREAM = CURRENT_POSTINGS_MERGE

STREAM_UPDATE_QUARANTINE = r"""
WITH checked AS (
  SELECT * EXCLUDE (lo, hi, f, t), """ + _CHECKS + r""" AS reasons FROM (
    SELECT *,
      CASE WHEN isfinite(f) THEN f END AS lo,
      CASE WHEN isfinite(t) THEN t END AS hi
    FROM (
      SELECT *,
        TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
        TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t
      FROM posting_updates
    )
  )
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

STREAM_AGENCY_DAILY_UPDATES = r"""
WITH e AS (
  SELECT nullif(trim(agency, ' '), '') AS agency,
    TRY_STRPTIME(substr(posting_updated, 1, 19), '%Y-%m-%dT%H:%M:%S') AS event_time,
    received_at
  FROM posting_updates
),
w AS (
  SELECT agency, date_trunc('day', event_time) AT TIME ZONE 'UTC' AS window_start,
    (date_trunc('day', event_time) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS window_end, received_at
  FROM e WHERE event_time IS NOT NULL
)
SELECT agency, window_start, window_end, count(*) AS updates
FROM w
WHERE received_at <= window_end + INTERVAL 3 DAY
GROUP BY ALL
"""

SANITIZED_COLUMN_NAMES = r"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  trim(regexp_replace(regexp_replace(replace(column_name, '#', 'num'), '[^a-zA-Z0-9_]', '_', 'g'), '_+', '_', 'g'), '_')
    AS sanitized_name
FROM information_schema.columns WHERE table_name = 'postings'
"""

_RAW_LIST = [
    "job_id", "agency", "posting_type", "num_of_positions", "business_title",
    "civil_service_title", "title_classification", "title_code_no", "level", "job_category",
    "full_time_part_time_indicator", "career_level", "salary_range_from", "salary_range_to",
    "salary_frequency", "work_location", "division_work_unit", "job_description",
    "minimum_qual_requirements", "preferred_skills", "additional_information", "to_apply",
    "hours_shift", "work_location_1", "recruitment_contact", "residency_requirement",
    "posting_date", "post_until", "posting_updated", "process_date",
]

POSTINGS_QUALITY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, count(*) AS row_count,
  count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '') AS missing_count,
  count(DISTINCT coalesce({c}, chr(0) || 'null')) AS distinct_count FROM postings"""
    for i, c in enumerate(_RAW_LIST)
)

# Versions: distinct records of both tables; one that the feed delivered ranks as a
# feed record with its latest arrival. Ascending winner order, NULL lowest, ties by
# the record's hash.
_VERSIONS = _RECORDS + r""",
versions AS (
  SELECT """ + ", ".join(_RAW_LIST) + r""", max(feed) AS feed, max(received_at) AS received_at,
    any_value(ts) AS ts, any_value(pts) AS pts, any_value(h) AS h
  FROM keyed GROUP BY """ + ", ".join(_RAW_LIST) + r"""
),
ordered AS (
  SELECT *, row_number() OVER w AS version_no, lead(ts) OVER w AS valid_to,
    lead(1) OVER w IS NULL AS is_current
  FROM versions
  WINDOW w AS (PARTITION BY job_id, posting_type ORDER BY ts ASC NULLS FIRST, pts ASC NULLS FIRST, feed,
    received_at ASC NULLS FIRST, h ASC)
),
history AS (
  SELECT job_id, posting_type, CAST(version_no AS INTEGER) AS version_no, ts AS valid_from, valid_to,
    is_current, process_date,
    (CASE WHEN isfinite(f) THEN f END * factor + CASE WHEN isfinite(t) THEN t END * factor) / 2.0 AS salary_mid_annual
  FROM (
    SELECT *,
      TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
      TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t,
      CASE
        WHEN contains(lower(nullif(trim(salary_frequency, ' '), '')), 'hour') THEN 2080.0
        WHEN contains(lower(nullif(trim(salary_frequency, ' '), '')), 'day')
          OR contains(lower(nullif(trim(salary_frequency, ' '), '')), 'daily') THEN 260.0
        ELSE 1.0
      END AS factor
    FROM ordered
  )
)
"""

POSTING_VERSION_HISTORY = "WITH " + _VERSIONS + " SELECT * FROM history"

SALARY_CHANGE_EVENTS = "WITH " + _VERSIONS + r"""
SELECT job_id, posting_type, version_no, old_salary, new_salary, changed_at FROM (
  SELECT job_id, posting_type, version_no,
    lag(salary_mid_annual) OVER (PARTITION BY job_id, posting_type ORDER BY version_no) AS old_salary,
    salary_mid_annual AS new_salary, valid_from AS changed_at
  FROM history
) WHERE version_no >= 2 AND old_salary IS DISTINCT FROM new_salary
"""

MERGE_CHANGE_LOG = "WITH " + _RECORDS + r""",
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY job_id, posting_type
      ORDER BY ts DESC NULLS LAST, pts DESC NULLS LAST, feed DESC, received_at DESC NULLS LAST, """ + _RECORD_ORDER + r""") AS rn_all,
    CASE WHEN feed = 0 THEN row_number() OVER (PARTITION BY job_id, posting_type, feed
      ORDER BY ts DESC NULLS LAST, pts DESC NULLS LAST, """ + _RECORD_ORDER + r""") END AS rn_export
  FROM keyed
),
merged AS (SELECT * FROM ranked WHERE rn_all = 1),
exported AS (SELECT * FROM ranked WHERE rn_export = 1),
touched AS (SELECT job_id, posting_type, count(*) AS feed_records FROM keyed WHERE feed = 1 GROUP BY ALL)
SELECT t.job_id, t.posting_type, t.feed_records,
  CASE WHEN e.job_id IS NULL THEN 'inserted'
       WHEN """ + " AND ".join(f"m.{c} IS NOT DISTINCT FROM e.{c}" for c in _RAW_LIST) + r""" THEN 'unchanged'
       ELSE 'updated' END AS change
FROM touched t
JOIN merged m ON m.job_id = t.job_id AND m.posting_type IS NOT DISTINCT FROM t.posting_type
LEFT JOIN exported e ON e.job_id = t.job_id AND e.posting_type IS NOT DISTINCT FROM t.posting_type
"""

AGENCY_RESOLVED_SALARY = "WITH " + ANALYSIS_ROWS + r""",
norm AS (
  SELECT agency, salary_mid_annual,
    nullif(upper(trim(regexp_replace(agency, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')), '') AS n
  FROM salaried
),
names AS (
  SELECT upper(trim(regexp_replace(agency_name, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')) AS n,
    count(DISTINCT agency_id) AS c, min(agency_id) AS id
  FROM agencies GROUP BY 1
),
aliases AS (
  SELECT upper(trim(regexp_replace(alias, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')) AS n,
    count(DISTINCT agency_id) AS c, min(agency_id) AS id
  FROM (SELECT agency_id, unnest(aliases) AS alias FROM agencies) GROUP BY 1
),
resolved AS (
  SELECT s.agency, s.salary_mid_annual,
    CASE WHEN nm.c = 1 THEN nm.id WHEN nm.c IS NULL AND al.c = 1 THEN al.id END AS agency_id
  FROM norm s LEFT JOIN names nm ON nm.n = s.n LEFT JOIN aliases al ON al.n = s.n
)
SELECT r.agency_id, a.agency_name, avg(r.salary_mid_annual) AS avg_salary, count(*) AS posting_count,
  count(DISTINCT r.agency) AS spellings
FROM resolved r LEFT JOIN agencies a ON a.agency_id = r.agency_id
GROUP BY r.agency_id, a.agency_name
"""

TITLE_PAY_POSITION = "WITH " + ANALYSIS_ROWS + r"""
SELECT t.title_code, s.agency, count(*) AS posting_count,
  avg(CASE WHEN t.pay_ceiling - t.pay_floor > 0
    THEN (s.salary_mid_annual - t.pay_floor) / (t.pay_ceiling - t.pay_floor) END) AS avg_position,
  count(*) FILTER (WHERE s.salary_mid_annual < t.pay_floor) / CAST(count(*) AS DOUBLE) AS below_share,
  count(*) FILTER (WHERE t.pay_ceiling IS NOT NULL AND s.salary_mid_annual > t.pay_ceiling)
    / CAST(count(*) AS DOUBLE) AS above_share
FROM salaried s JOIN title_codes t ON t.title_code = trim(s.title_code_no, ' ')
GROUP BY t.title_code, s.agency
"""

POSTING_LIFETIME_BY_CATEGORY = "WITH " + ANALYSIS_ROWS + r"""
SELECT job_category, count(*) AS postings,
  avg(date_diff('day', posting_date, post_until)) AS avg_days,
  CAST(max(date_diff('day', posting_date, post_until)) AS INTEGER) AS max_days,
  count(*) FILTER (WHERE post_until >= process_date) / CAST(count(*) AS DOUBLE) AS open_share
FROM analysis
WHERE posting_date IS NOT NULL AND post_until IS NOT NULL AND post_until >= posting_date
GROUP BY job_category
"""

CATEGORY_PAY_DISPERSION = "WITH " + ANALYSIS_ROWS + r""",
ranked AS (
  SELECT job_category, salary_mid_annual,
    row_number() OVER (PARTITION BY job_category ORDER BY salary_mid_annual) AS r,
    count(*) OVER (PARTITION BY job_category) AS n
  FROM salaried
),
q AS (
  SELECT job_category, any_value(n) AS n,
    max(CASE WHEN r = CAST(ceil(25 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS q1,
    max(CASE WHEN r = CAST(ceil(75 * n / 100.0) AS BIGINT) THEN salary_mid_annual END) AS q3
  FROM ranked GROUP BY job_category
),
m AS (
  SELECT job_category, avg(salary_mid_annual) AS avg_salary, stddev_samp(salary_mid_annual) AS stddev_salary
  FROM salaried GROUP BY job_category
)
SELECT q.job_category, q.n, m.avg_salary, m.stddev_salary, m.stddev_salary / m.avg_salary AS cv,
  q.q1, q.q3, q.q3 - q.q1 AS iqr
FROM q JOIN m USING (job_category)
"""

POSTING_RECORD_TIES = "WITH " + _RECORDS + r""",
ranked AS (
  SELECT job_id, posting_type, ts, h,
    rank() OVER (PARTITION BY job_id, posting_type
      ORDER BY ts DESC NULLS LAST, pts DESC NULLS LAST, feed DESC, received_at DESC NULLS LAST) AS rk
  FROM keyed
)
SELECT job_id, posting_type, count(DISTINCT h) AS tied_versions, max(ts) AS update_time
FROM ranked WHERE rk = 1
GROUP BY job_id, posting_type
HAVING count(DISTINCT h) >= 2
"""

AGENCY_POSTING_CHURN = "WITH " + ANALYSIS_ROWS + r""",
events AS (
  SELECT agency, job_id, posting_type, date_trunc('month', posting_date) AS month, 'open' AS kind
  FROM analysis WHERE posting_date IS NOT NULL
  UNION ALL
  SELECT agency, job_id, posting_type, date_trunc('month', post_until), 'close'
  FROM analysis WHERE post_until IS NOT NULL
)
SELECT agency, CAST(month AS DATE) AS month,
  count(DISTINCT (job_id, posting_type)) FILTER (WHERE kind = 'open') AS opened,
  count(DISTINCT (job_id, posting_type)) FILTER (WHERE kind = 'close') AS closing
FROM events GROUP BY agency, month
"""

DEGREE_PAY_CORRELATION = "WITH " + ANALYSIS_ROWS + r""",
counted AS (
  SELECT job_category, salary_mid_annual AS pay,
    list_position(['High School', 'Associate', 'Bachelor', 'Master', 'PhD'], degree_level) AS degree
  FROM salaried WHERE degree_level <> 'Unspecified'
),
scoped AS (SELECT job_category, pay, degree FROM counted UNION ALL SELECT NULL, pay, degree FROM counted),
ranked AS (
  SELECT job_category,
    rank() OVER (PARTITION BY job_category ORDER BY pay)
      + (count(*) OVER (PARTITION BY job_category, pay) - 1) / 2.0 AS pay_rank,
    rank() OVER (PARTITION BY job_category ORDER BY degree)
      + (count(*) OVER (PARTITION BY job_category, degree) - 1) / 2.0 AS degree_rank
  FROM scoped
)
SELECT job_category, count(*) AS posting_count,
  CASE WHEN min(pay_rank) < max(pay_rank) AND min(degree_rank) < max(degree_rank)
    THEN round(corr(pay_rank, degree_rank), 9) END AS rank_correlation
FROM ranked GROUP BY job_category
"""

# Each posting's winner is looked up anew before and after every day of the feed.
FEED_UPDATE_CHURN = "WITH " + _RECORDS + r""",
dated AS (
  SELECT job_id, posting_type, nullif(trim(agency, ' '), '') AS agency, h, feed,
    row_number() OVER (ORDER BY ts NULLS FIRST, pts NULLS FIRST, feed, received_at NULLS FIRST, h) AS place,
    TRY_CAST(regexp_extract(process_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS day
  FROM keyed
),
ordered AS (SELECT *, CASE WHEN feed = 1 THEN coalesce(day, DATE '9999-12-31') ELSE DATE '0001-01-01' END AS due FROM dated),
touched AS (SELECT DISTINCT job_id, posting_type, day, due FROM ordered WHERE feed = 1),
merged AS (
  SELECT t.job_id, t.posting_type, t.day,
    max_by(o.h, o.place) FILTER (o.due < t.due) AS before, max_by(o.h, o.place) AS after,
    max_by(coalesce(o.agency, ''), o.place) AS agency
  FROM touched t JOIN ordered o
    ON o.job_id = t.job_id AND o.posting_type IS NOT DISTINCT FROM t.posting_type AND o.due <= t.due
  GROUP BY ALL
)
SELECT nullif(agency, '') AS agency, day AS process_day, count(*) FILTER (before IS NULL) AS inserted,
  count(*) FILTER (before <> after) AS updated, count(*) FILTER (before = after) AS unchanged
FROM merged GROUP BY ALL
"""

# Every current posting with the agency and title it resolves to.
CURRENT_POSTINGS_MART = "WITH merged AS (" + CURRENT_POSTINGS_MERGE + r"""),
typed AS (
  SELECT *,
    TRY_CAST(replace(replace(salary_range_from, '$', ''), ',', '') AS DOUBLE) AS f,
    TRY_CAST(replace(replace(salary_range_to, '$', ''), ',', '') AS DOUBLE) AS t,
    CASE WHEN contains(lower(salary_frequency), 'hour') THEN 2080.0
         WHEN contains(lower(salary_frequency), 'day') OR contains(lower(salary_frequency), 'daily') THEN 260.0
         ELSE 1.0 END AS factor,
    lower(minimum_qual_requirements) AS quals
  FROM merged
),
spellings AS (
  SELECT agency AS raw_agency, nullif(upper(trim(regexp_replace(agency, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' ')), '') AS norm
  FROM (SELECT DISTINCT agency FROM merged)
),
agency_names AS (
  SELECT a.agency_id, 1 AS level, a.agency_name AS name FROM agencies a
  UNION SELECT agency_id, 2, unnest(aliases) FROM agencies
),
matches AS (
  SELECT s.raw_agency, n.agency_id, n.level
  FROM spellings s JOIN agency_names n
    ON s.norm = upper(trim(regexp_replace(n.name, '[ \t\n\r\x0B\f\x{00A0}\x{0085}\x{2028}\x{2029}]+', ' ', 'g'), ' '))
),
linked AS (
  SELECT raw_agency, min(agency_id) AS agency_id
  FROM matches m WHERE level = (SELECT min(level) FROM matches o WHERE o.raw_agency = m.raw_agency)
  GROUP BY raw_agency HAVING count(DISTINCT agency_id) = 1
)
SELECT m.job_id, m.posting_type, l.agency_id, c.title_code,
  nullif(trim(m.business_title, ' '), '') AS business_title,
  coalesce(nullif(trim(m.job_category, ' '), ''), 'Unspecified') AS job_category,
  TRY_CAST(regexp_replace(m.num_of_positions, '[^0-9]', '', 'g') AS INTEGER) AS num_positions,
  TRY_CAST(regexp_extract(m.posting_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS posting_date,
  TRY_CAST(regexp_extract(m.post_until, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE) AS post_until,
  (CASE WHEN isfinite(m.f) THEN m.f END * m.factor + CASE WHEN isfinite(m.t) THEN m.t END * m.factor) / 2.0 AS salary_mid_annual,
  CASE
    WHEN regexp_matches(quals, 'ph\.?d|doctorate|doctoral') THEN 'PhD'
    WHEN regexp_matches(quals, 'master[''\\]?s|m\.b\.a|m\.s\.|graduate degree') THEN 'Master'
    WHEN regexp_matches(quals, 'baccalaureate|bachelor|four.?year college|college degree') THEN 'Bachelor'
    WHEN regexp_matches(quals, 'associate|60 semester credit') THEN 'Associate'
    WHEN regexp_matches(quals, 'high school|h\.?s\.|ged|equivalent') THEN 'High School'
    ELSE 'Unspecified'
  END AS degree_level,
  CAST(CASE upper(m.full_time_part_time_indicator) WHEN 'F' THEN 1 WHEN 'P' THEN 0 END AS INTEGER) AS is_full_time,
  coalesce(list_sort(list_distinct(""" + _SKILL_SPLIT + r""")), []) AS skills
FROM typed m
LEFT JOIN linked l ON l.raw_agency = m.agency
LEFT JOIN title_codes c ON c.title_code = trim(m.title_code_no, ' ')
"""

# Every column of every row as one row, a missing value as NULL.
_CELLS = "unnest([" + ", ".join(
    f"{{'name': '{c}', 'text': CASE WHEN trim({c}, ' ') != '' THEN {c} END}}" for c in _RAW_LIST
) + "], recursive := true)"

FEED_DRIFT_REPORT = r"""
WITH cells AS (
  SELECT 'export' AS origin, NULL AS day, """ + _CELLS + r""" FROM postings
  UNION ALL
  SELECT 'feed', TRY_CAST(regexp_extract(process_date, '^ *(\d{4}-\d{1,2}-\d{1,2})(?:[^0-9]|$)', 1) AS DATE), """ + _CELLS + r"""
  FROM posting_updates
),
kinds AS (
  SELECT origin, day, name, 'value' AS kind, text AS key FROM cells
  UNION ALL
  SELECT origin, day, name, 'form', regexp_replace(regexp_replace(text, '\p{L}+', 'a', 'g'), '\p{Nd}+', '9', 'g') FROM cells
),
shares AS (
  SELECT origin, day, name, kind, key, count(*) / sum(count(*)) OVER (PARTITION BY origin, day, name, kind) AS share
  FROM kinds GROUP BY origin, day, name, kind, key
),
days AS (SELECT DISTINCT day FROM shares WHERE origin = 'feed'),
differences AS (
  SELECT day, name, kind, key, share AS of_day, 0 AS of_export FROM shares WHERE origin = 'feed'
  UNION ALL
  SELECT d.day, name, kind, key, 0, share FROM shares CROSS JOIN days d WHERE origin = 'export'
),
summed AS (
  SELECT day, name, kind, key, sum(of_day) AS of_day, sum(of_export) AS of_export FROM differences GROUP BY ALL
),
sizes AS (SELECT day, name, count(*) AS row_count FROM cells WHERE origin = 'feed' GROUP BY ALL)
SELECT s.day AS process_day, s.name AS column_name, z.row_count,
  coalesce(sum(of_day) FILTER (WHERE kind = 'value' AND key IS NULL), 0) AS missing_share,
  CASE WHEN sum(of_export) > 0 THEN coalesce(sum(of_export) FILTER (WHERE kind = 'value' AND key IS NULL), 0) END
    AS exported_missing_share,
  CASE WHEN sum(of_export) > 0 THEN sum(abs(of_day - of_export)) FILTER (WHERE kind = 'value') / 2 END AS value_distance,
  CASE WHEN sum(of_export) > 0 THEN sum(abs(of_day - of_export)) FILTER (WHERE kind = 'form') / 2 END AS form_distance
FROM summed s JOIN sizes z ON z.name = s.name AND z.day IS NOT DISTINCT FROM s.day
GROUP BY s.day, s.name, z.row_count
"""

UNLISTED_SKILLS = r"""
WITH mentions AS (
  SELECT job_id, array_to_string(regexp_extract_all(mention, '\p{L}+'), ' ') AS skill
  FROM (SELECT job_id, unnest(""" + _SKILL_SPLIT + r""") AS mention FROM postings)
),
known AS (SELECT skill FROM mentions WHERE skill != '' GROUP BY skill HAVING count(*) >= 5),
texts AS (
  SELECT DISTINCT job_id, ' ' || array_to_string(regexp_extract_all(lower(text), '\p{L}+'), ' ') || ' ' AS text
  FROM (SELECT job_id, unnest([job_description, minimum_qual_requirements]) AS text FROM postings)
)
SELECT DISTINCT t.job_id, k.skill FROM texts t JOIN known k ON contains(t.text, ' ' || k.skill || ' ')
EXCEPT
SELECT job_id, skill FROM mentions
"""

COLUMN_DEPENDENCIES = r"""
WITH rows AS (SELECT row_number() OVER () AS id, * FROM postings),
cells AS (
  SELECT id, unnest([""" + ", ".join(f"{{'name': '{c}', 'text': {c}}}" for c in _RAW_LIST) + r"""], recursive := true) FROM rows
),
pairs AS (
  SELECT a.name AS determinant, b.name AS dependent, a.text AS value, count(*) AS n
  FROM cells a JOIN cells b USING (id) WHERE a.name != b.name GROUP BY a.name, b.name, a.text, b.text
),
kept AS (SELECT determinant, dependent, value, max(n) AS n, sum(n) AS total FROM pairs GROUP BY ALL),
largest AS (SELECT name, max(n) AS n FROM (SELECT name, text, count(*) AS n FROM cells GROUP BY ALL) GROUP BY name)
SELECT determinant, dependent, count(*) AS determinant_values, sum(kept.total - kept.n) AS error_rows,
  sum(kept.total) - any_value(largest.n) AS unaided_error_rows
FROM kept JOIN largest ON largest.name = dependent GROUP BY determinant, dependent
"""
