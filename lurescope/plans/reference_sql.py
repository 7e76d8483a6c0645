"""Reference SQL (DuckDB dialect) for the jobs whose results are fully specified.

Each constant is one SELECT over the raw tables, registered as views under
their table names.  The tests run them with DuckDB and compare the results
with the Spark jobs; they restate each rule independently of the Spark code.
"""

from __future__ import annotations

# Unicode white space as RE2 understands it: separators plus the ASCII controls.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]+"


def norm(x: str) -> str:
    return f"lower(trim(regexp_replace(coalesce({x}, ''), '{_WS}', ' ', 'g')))"


def strip(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{_WS}', ''), '{_WS}$', '')"


def outcome(x: str) -> str:
    t = norm(x)
    return (
        f"CASE WHEN {t} IN ('no action','noaction','email view','view','viewed','opened','tm sent') THEN 0 "
        f"WHEN {t} IN ('email click','clicked link','clicked','click') THEN 1 "
        f"WHEN {t} IN ('reported','report','reported phishing','reported phish') THEN 2 ELSE -1 END"
    )


def nonempty(x: str) -> str:
    return f"nullif({x}, '')"


CURRENT_EVENTS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) AS _rn FROM drill_events
),
cur AS (
  SELECT * EXCLUDE (_rn), {outcome('event_type')} AS outcome, {nonempty(norm('employee_id'))} AS employee_key
  FROM ranked
  WHERE _rn = 1 AND event_type IS NOT NULL AND trim(regexp_replace(event_type, '{_WS}', ' ', 'g')) <> ''
    AND sent_at IS NOT NULL
)"""


def metric_select(total: str = "total_events") -> str:
    """Rates and risk in integer hundredths, rounded half up."""
    c = f"CASE WHEN {total} > 0 THEN (20000 * clicked_count + {total}) // (2 * {total}) ELSE 0 END"
    r = f"CASE WHEN {total} > 0 THEN (20000 * reported_count + {total}) // (2 * {total}) ELSE 0 END"
    n = f"CASE WHEN {total} > 0 THEN (20000 * no_action_count + {total}) // (2 * {total}) ELSE 0 END"
    return (
        f"total_events, clicked_count, reported_count, no_action_count, "
        f"({c}) / 100.0 AS click_rate_percent, ({r}) / 100.0 AS report_rate_percent, "
        f"({n}) / 100.0 AS no_action_rate_percent, "
        f"((7 * ({c}) + 3 * (10000 - ({r})) + 5) // 10) / 100.0 AS risk_score, total_events < 5 AS low_sample"
    )


COUNTS = (
    "count(*) AS total_events, count(*) FILTER (WHERE outcome = 1) AS clicked_count, "
    "count(*) FILTER (WHERE outcome = 2) AS reported_count, count(*) FILTER (WHERE outcome = 0) AS no_action_count"
)


def _with(body: str, *extra: str) -> str:
    ctes = ",\n".join([CURRENT_EVENTS_CTE.strip(), *extra])
    return f"WITH {ctes}\n{body}"


CITY_METRICS_CTE = f"city_counts AS (SELECT city, {COUNTS} FROM cur GROUP BY city), " \
                   f"city_metrics AS (SELECT city, {metric_select()} FROM city_counts)"

INGEST_EVENTS_SQL = _with("SELECT * EXCLUDE (outcome, employee_key) FROM cur")

GROUP_SUMMARY_SQL = _with(
    "SELECT * FROM city_metrics ORDER BY risk_score DESC, city ASC NULLS LAST LIMIT 20", CITY_METRICS_CTE)

OVERALL_SUMMARY_SQL = _with(f"SELECT {metric_select()} FROM (SELECT {COUNTS} FROM cur) WHERE total_events > 0")

PERIOD_TREND_SQL = _with(
    f"SELECT period, {metric_select()} FROM (SELECT strftime(sent_at, '%Y-%m') AS period, {COUNTS} FROM cur "
    f"GROUP BY 1) ORDER BY period")

GROUP_PERIOD_TREND_SQL = _with(
    f"SELECT department, period, {metric_select()} FROM (SELECT department, strftime(sent_at, '%Y-%m') AS period, "
    f"{COUNTS} FROM cur GROUP BY 1, 2) ORDER BY department ASC NULLS LAST, period")

RISK_BANDS_SQL = _with(
    "SELECT city, risk_score, click_rate_percent, report_rate_percent, "
    "CASE WHEN risk_score >= 50 THEN 'High' WHEN risk_score >= 20 THEN 'Medium' ELSE 'Low' END AS risk_band "
    "FROM city_metrics ORDER BY risk_score DESC, city ASC NULLS LAST LIMIT 10", CITY_METRICS_CTE)

LEADING_GROUPS_SQL = _with(
    "SELECT * FROM ("
    "(SELECT 'click_rate_percent' AS metric, city, click_rate_percent AS value FROM city_metrics "
    " ORDER BY click_rate_percent DESC, city ASC NULLS LAST LIMIT 1) UNION ALL "
    "(SELECT 'report_rate_percent', city, report_rate_percent FROM city_metrics "
    " ORDER BY report_rate_percent DESC, city ASC NULLS LAST LIMIT 1) UNION ALL "
    "(SELECT 'risk_score', city, risk_score FROM city_metrics ORDER BY risk_score DESC, city ASC NULLS LAST LIMIT 1))",
    CITY_METRICS_CTE)

TIED_EXTREME_GROUPS_SQL = _with(
    "SELECT 'highest' AS extreme, city, risk_score, total_events FROM city_metrics "
    "WHERE risk_score = (SELECT max(risk_score) FROM city_metrics) UNION ALL "
    "SELECT 'lowest', city, risk_score, total_events FROM city_metrics "
    "WHERE risk_score = (SELECT min(risk_score) FROM city_metrics) "
    "ORDER BY extreme, total_events DESC, city ASC NULLS LAST", CITY_METRICS_CTE)

TOP_CLICKED_VALUES_SQL = _with(
    "SELECT field, value, clicks, rank FROM ("
    " SELECT field, value, count(*) AS clicks, "
    "  CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value ASC) AS INTEGER) AS rank "
    f" FROM (SELECT 'subject' AS field, coalesce({strip('subject')}, 'Unknown') AS value FROM cur WHERE outcome = 1 "
    f"  UNION ALL SELECT 'template', coalesce({strip('template')}, 'Unknown') FROM cur WHERE outcome = 1 "
    f"  UNION ALL SELECT 'campaign', coalesce({strip('campaign')}, 'Unknown') FROM cur WHERE outcome = 1) "
    " GROUP BY field, value) WHERE rank <= 20 ORDER BY field, rank")

DATASET_STATISTICS_SQL = _with(
    "SELECT count(*) AS total_events, count(DISTINCT employee_key) AS profiles, count(DISTINCT city) AS distinct_cities, "
    "count(DISTINCT department) AS distinct_departments, count(DISTINCT campaign) AS distinct_campaigns, "
    "count(DISTINCT template) AS distinct_templates FROM cur")

FILTER_EQUALS_SQL = _with("SELECT event_id FROM cur WHERE lower(coalesce(department, '')) = 'tax'")

FILTER_IN_SQL = _with("SELECT event_id FROM cur WHERE lower(coalesce(city, '')) IN ('bristol', 'ahmedabad')")

FILTER_REGEX_SQL = _with(
    "SELECT event_id FROM cur WHERE regexp_matches(coalesce(subject, ''), '(?i)invoice|pay(roll|ment)')")

FILTER_PERIOD_SQL = _with(
    "SELECT event_id FROM cur WHERE sent_at >= TIMESTAMP '2025-09-01' AND sent_at < TIMESTAMP '2025-10-01'")

SCAN_RECENT_SQL = _with(
    "SELECT event_id, employee_id, sent_at FROM cur ORDER BY sent_at DESC, event_id DESC LIMIT 50000")

EMPLOYEE_EVENTS_SQL = _with(
    f"SELECT event_id, sent_at, event_type FROM cur WHERE {norm('employee_id')} = 'ff5eed00-q' "
    f"OR {norm('alt_employee_id')} = 'ff5eed00-q' ORDER BY sent_at DESC, event_id DESC")

LATEST_CAMPAIGN_SQL = _with(
    "SELECT campaign, sent_at AS latest_sent_at FROM cur WHERE contains(lower(campaign), 'drill_march') "
    "ORDER BY sent_at DESC, event_id DESC LIMIT 1")

CAMPAIGN_ROSTER_SQL = _with(
    "SELECT event_id, employee_id, sent_at, event_type, "
    " (SELECT count(*) FROM m) AS matched_events, (SELECT count(DISTINCT employee_key) FROM m) AS distinct_employees "
    "FROM m ORDER BY sent_at DESC, event_id DESC LIMIT 5000",
    "target AS (SELECT campaign FROM cur WHERE contains(lower(campaign), 'drill_march') "
    " ORDER BY sent_at DESC, event_id DESC LIMIT 1)",
    "m AS (SELECT * FROM cur WHERE outcome = 1 AND campaign = (SELECT campaign FROM target))")

MASK_BY_ROLE_SQL = _with(
    "SELECT * EXCLUDE (outcome, employee_key, employee_id, alt_employee_id, first_name, last_name, email), "
    "true AS personal_information_hidden FROM cur")

_EMAIL_TEXT = norm(f"concat_ws(' ', {norm('template')}, {norm('subject')})")

NORMALIZE_TEXT_SQL = _with(
    f"SELECT event_id, {norm('city')} AS city_norm, {norm('department')} AS department_norm, "
    f"{_EMAIL_TEXT} AS email_text FROM cur")


def _fold(x: str) -> str:
    v = norm(x)
    return (f"CASE WHEN {v} IN ('', 'unknown', 'unk', 'null', 'none', 'nan', 'na', 'n/a', 'not available') "
            f"THEN 'other' ELSE {v} END")


FOLD_UNKNOWNS_SQL = _with(
    f"SELECT event_id, {_fold('city')} AS city, {_fold('department')} AS department, {_fold('grade')} AS grade, "
    f"{_fold('org_area')} AS org_area FROM cur")

LABEL_OUTCOME_SQL = _with(
    "SELECT event_id, CAST(outcome AS INTEGER) AS outcome, CASE outcome WHEN 0 THEN 'No Action' "
    "WHEN 1 THEN 'Clicked Link' WHEN 2 THEN 'Reported' END AS outcome_label FROM cur")


def _hire(x: str) -> str:
    t = strip(x)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


TENURE_YEARS_SQL = _with(
    "SELECT event_id, CASE WHEN h IS NULL OR h = TIMESTAMP '1900-01-01' THEN 0.0 "
    "ELSE greatest(CAST(trunc(epoch_us(sent_at - h) / 86400000000.0) AS BIGINT) / 365.25, 0.0) END AS tenure_years "
    f"FROM (SELECT event_id, sent_at, {_hire('hire_date')} AS h FROM cur)")

SEND_TIME_FEATURES_SQL = _with(
    "SELECT event_id, CAST(hour(sent_at) AS INTEGER) AS sent_hour, CAST(day(sent_at) AS INTEGER) AS sent_day, "
    "CAST(month(sent_at) AS INTEGER) AS sent_month, CAST(isodow(sent_at) - 1 AS INTEGER) AS sent_weekday, "
    "CAST(CASE WHEN isodow(sent_at) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, "
    "CAST(CASE WHEN hour(sent_at) BETWEEN 9 AND 18 THEN 1 ELSE 0 END AS INTEGER) AS is_business_hour FROM cur")

CALENDAR_PERIODS_SQL = _with(
    "SELECT event_id, CAST(year(sent_at) AS INTEGER) AS sent_year, CAST(month(sent_at) AS INTEGER) AS sent_month, "
    "lower(strftime(sent_at, '%b')) AS month_abbr, strftime(sent_at, '%Y-%m') AS period FROM cur")

ENCODE_ATTRIBUTES_SQL = _with(
    f"SELECT event_id, CAST(coalesce(list_position(['ba1','ba2','ba3','ba4','avp','vp','d','md'], {_fold('grade')}) - 1, -1) "
    f"AS INTEGER) AS grade_code, CAST(CASE WHEN {norm('is_monitored')} = 'yes' THEN 1 ELSE 0 END AS INTEGER) "
    f"AS monitored_code FROM cur")

ORG_AREA_GROUPS_SQL = _with(
    f"SELECT c.event_id, coalesce(l.org_group, 'other') AS org_group, CAST(coalesce(l.org_code, 4) AS INTEGER) AS org_code "
    f"FROM cur c LEFT JOIN org_area_lookup l ON l.org_area = {_fold('c.org_area')}")

CITY_ZONES_SQL = _with(
    f"SELECT c.event_id, CASE WHEN contains({norm('c.city')}, 'working from home') THEN 'Remote' "
    f"ELSE coalesce(z.zone, 'Other') END AS city_zone, CAST(CASE WHEN contains({norm('c.city')}, 'working from home') "
    f"THEN 10 ELSE coalesce(z.zone_code, 11) END AS INTEGER) AS zone_code "
    f"FROM cur c LEFT JOIN zone_lookup z ON z.city = {norm('c.city')}")

LATEST_EVENT_SQL = _with(
    "SELECT employee_key, arg_max(event_id, (sent_at, event_id)) AS event_id, max(sent_at) AS sent_at, "
    "arg_max(event_type, (sent_at, event_id)) AS event_type FROM cur WHERE employee_key IS NOT NULL GROUP BY 1")

HISTORY_COUNT_SQL = _with(
    "SELECT event_id, CASE WHEN employee_key IS NULL THEN 0 ELSE row_number() OVER "
    "(PARTITION BY employee_key ORDER BY sent_at, event_id) - 1 END AS past_events FROM cur")

HISTORY_EMA_SQL = _with(
    "SELECT event_id, "
    " CASE WHEN employee_key IS NULL OR fc IS NULL OR len(fc) = 0 THEN 0.0 ELSE list_reduce(fc, lambda a, b: 0.5::DOUBLE * b + 0.5::DOUBLE * a) END "
    "  AS past_click_ema, "
    " CASE WHEN employee_key IS NULL OR fr IS NULL OR len(fr) = 0 THEN 0.0 ELSE list_reduce(fr, lambda a, b: 0.5::DOUBLE * b + 0.5::DOUBLE * a) END "
    "  AS past_report_ema, "
    " CASE WHEN employee_key IS NULL OR fn IS NULL OR len(fn) = 0 THEN 0.0 ELSE list_reduce(fn, lambda a, b: 0.5::DOUBLE * b + 0.5::DOUBLE * a) END "
    "  AS past_no_action_ema "
    "FROM (SELECT event_id, employee_key, "
    " list(CASE WHEN outcome = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) OVER w AS fc, "
    " list(CASE WHEN outcome = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) OVER w AS fr, "
    " list(CASE WHEN outcome = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) OVER w AS fn "
    " FROM cur WINDOW w AS (PARTITION BY employee_key ORDER BY sent_at, event_id "
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))")

DATASET_VALIDATION_SQL = _with(
    "SELECT count(*) AS events_rows, (SELECT count(DISTINCT employee_key) FROM cur) AS profile_rows, "
    "count(*) > 0 AS events_valid, (SELECT count(DISTINCT employee_key) FROM cur) > 0 AS profiles_valid, "
    "CAST([] AS VARCHAR[]) AS missing_columns FROM cur")

TAG_BY_RULES_SQL = (
    "SELECT q.question_id, r.label AS rule_label, r.priority AS rule_priority, "
    "CASE WHEN r.label IS NOT NULL THEN 1.0 END AS rule_score FROM analyst_questions q LEFT JOIN LATERAL ("
    f" SELECT label, priority FROM router_rules WHERE {norm('q.text')} <> '' AND contains({norm('q.text')}, phrase) "
    " ORDER BY priority LIMIT 1) r ON true")


def _missing(x: str) -> str:
    t = f"trim(regexp_replace({x}, '{_WS}', ' ', 'g'))"
    return f"({x} IS NULL OR {t} = '' OR lower({t}) IN ('none', 'nan', 'null'))"


_SCENARIO_FIELDS = ("city", "org_area", "grade", "department", "business_area_1", "business_area_2",
                    "business_area_3", "business_area_4", "business_area_5", "campaign", "template", "subject",
                    "event_type", "sent_at", "hire_date", "is_monitored")

INPUT_COMPLETENESS_SQL = (
    "SELECT scenario_id, CAST(16 - len(missing) AS INTEGER) AS present_fields, "
    "round((16 - len(missing)) * 100.0 / 16, 2) AS completeness_percent, missing AS missing_fields, "
    "CASE WHEN list_contains(missing, 'subject') THEN 'invalid' WHEN (16 - len(missing)) * 100.0 / 16 >= 80 THEN 'high' "
    "WHEN (16 - len(missing)) * 100.0 / 16 >= 40 THEN 'medium' ELSE 'low' END AS input_quality, "
    "NOT list_contains(missing, 'subject') AS can_score FROM (SELECT scenario_id, "
    "list_filter([" + ", ".join(f"CASE WHEN {_missing(f)} THEN '{f}' END" for f in _SCENARIO_FIELDS)
    + "], lambda x: x IS NOT NULL) AS missing FROM drill_scenarios)")

CAMPAIGN_SUMMARY_SQL = _with(
    f"SELECT campaign, first_sent_at, last_sent_at, {metric_select()} FROM (SELECT campaign, {COUNTS}, "
    f"min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at FROM cur GROUP BY campaign) "
    f"ORDER BY risk_score DESC, campaign ASC NULLS LAST")

EMPLOYEE_PERIOD_TREND_SQL = _with(
    f"SELECT employee_key, period, {metric_select()} FROM (SELECT employee_key, strftime(sent_at, '%Y-%m') AS period, "
    f"{COUNTS} FROM cur WHERE employee_key IS NOT NULL GROUP BY 1, 2) ORDER BY employee_key, period")

REFERENCE_SQL = {
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
    "employee_period_trend": EMPLOYEE_PERIOD_TREND_SQL,
    "ingest_events": INGEST_EVENTS_SQL,
    "group_summary": GROUP_SUMMARY_SQL,
    "overall_summary": OVERALL_SUMMARY_SQL,
    "period_trend": PERIOD_TREND_SQL,
    "group_period_trend": GROUP_PERIOD_TREND_SQL,
    "risk_bands": RISK_BANDS_SQL,
    "leading_groups": LEADING_GROUPS_SQL,
    "tied_extreme_groups": TIED_EXTREME_GROUPS_SQL,
    "top_clicked_values": TOP_CLICKED_VALUES_SQL,
    "dataset_statistics": DATASET_STATISTICS_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "filter_in": FILTER_IN_SQL,
    "filter_regex": FILTER_REGEX_SQL,
    "filter_period": FILTER_PERIOD_SQL,
    "scan_recent": SCAN_RECENT_SQL,
    "employee_events": EMPLOYEE_EVENTS_SQL,
    "latest_campaign": LATEST_CAMPAIGN_SQL,
    "campaign_roster": CAMPAIGN_ROSTER_SQL,
    "mask_by_role": MASK_BY_ROLE_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "fold_unknowns": FOLD_UNKNOWNS_SQL,
    "label_outcome": LABEL_OUTCOME_SQL,
    "tenure_years": TENURE_YEARS_SQL,
    "send_time_features": SEND_TIME_FEATURES_SQL,
    "calendar_periods": CALENDAR_PERIODS_SQL,
    "encode_attributes": ENCODE_ATTRIBUTES_SQL,
    "org_area_groups": ORG_AREA_GROUPS_SQL,
    "city_zones": CITY_ZONES_SQL,
    "latest_event": LATEST_EVENT_SQL,
    "history_count": HISTORY_COUNT_SQL,
    "history_ema": HISTORY_EMA_SQL,
    "dataset_validation": DATASET_VALIDATION_SQL,
    "tag_by_rules": TAG_BY_RULES_SQL,
    "input_completeness": INPUT_COMPLETENESS_SQL,
}


# ---- text similarity, themes and employee profiles ----------------------------------------------

def _buckets(text: str) -> str:
    return (f"list_transform(regexp_extract_all({text}, '[\\pL\\p{{Nd}}]+'), "
            f"lambda t: (('0x' || substr(md5(t), 1, 8))::UBIGINT % 1024)::INTEGER)")


def _bucket_counts(name: str, source: str, key: str, text: str) -> str:
    """CTEs <name>_b (key, bucket, n) and <name>_n (key, len) for the texts of ``source``."""
    return (
        f"{name}_b AS (SELECT {key}, bucket, count(*)::DOUBLE AS n FROM "
        f"(SELECT {key}, unnest({_buckets(text)}) AS bucket FROM {source}) GROUP BY ALL), "
        f"{name}_n AS (SELECT {key}, sqrt(sum(n * n)) AS len FROM {name}_b GROUP BY ALL)"
    )


_CATEGORY_CTES = (
    f"cats AS (SELECT category, category_set, position, {norm('description')} AS dtext FROM text_categories), "
    + _bucket_counts("cat", "cats", "category", "dtext")
)

_TEXT_SIM_CTES = (
    f"texts AS (SELECT DISTINCT {_EMAIL_TEXT} AS text FROM cur), "
    + _bucket_counts("txt", "texts", "text", "text") + ", " + _CATEGORY_CTES + ", "
    "dots AS (SELECT t.text, c.category, sum(t.n * c.n) AS dot FROM txt_b t JOIN cat_b c USING (bucket) GROUP BY ALL), "
    "sims AS (SELECT x.text, c.category, c.category_set, c.position, "
    " coalesce(d.dot / (tn.len * cn.len), 0.0) AS similarity FROM texts x CROSS JOIN cats c "
    " LEFT JOIN dots d ON d.text = x.text AND d.category = c.category "
    " LEFT JOIN txt_n tn ON tn.text = x.text LEFT JOIN cat_n cn ON cn.category = c.category)"
)

CATEGORY_SIMILARITY_SQL = _with("SELECT text, category, similarity FROM sims", _TEXT_SIM_CTES)

_THEMES = ("security_credential", "financial", "urgency_pressure", "authority_trust", "link_attachment")
_FUNCTIONS = ("technology_security", "finance_risk_control", "customer_business_operations", "leadership_strategy")

EMAIL_THEME_SCORES_SQL = _with(
    "SELECT e.event_id, " + ", ".join(
        f"coalesce(max(s.similarity) FILTER (WHERE s.category = '{t}'), 0.0) AS {t}_similarity" for t in _THEMES)
    + f" FROM (SELECT event_id, {_EMAIL_TEXT} AS text FROM cur) e LEFT JOIN sims s ON s.text = e.text GROUP BY e.event_id",
    _TEXT_SIM_CTES)

_BUSINESS_TEXT = norm("concat_ws(' ', " + ", ".join(
    norm(c) for c in ("department", "business_area_1", "business_area_2", "business_area_3", "business_area_4",
                      "business_area_5")) + ")")

BUSINESS_FUNCTION_SCORES_SQL = _with(
    "SELECT e.event_id, " + ", ".join(
        f"coalesce(sum(t.n * c.n) FILTER (WHERE c.category = '{f}') / (any_value(tn.len) * "
        f"max(cn.len) FILTER (WHERE c.category = '{f}')), 0.0) AS {f}_similarity" for f in _FUNCTIONS)
    + " FROM btexts e LEFT JOIN bt_b t ON t.event_id = e.event_id LEFT JOIN cat_b c ON c.bucket = t.bucket "
      "LEFT JOIN bt_n tn ON tn.event_id = e.event_id LEFT JOIN cat_n cn ON cn.category = c.category "
      "GROUP BY e.event_id",
    f"btexts AS (SELECT event_id, {_BUSINESS_TEXT} AS text FROM cur), "
    + _bucket_counts("bt", "btexts", "event_id", "text") + ", " + _CATEGORY_CTES)

_THEMED_CTES = (
    _TEXT_SIM_CTES + ", "
    "best AS (SELECT text, arg_min(category, (-similarity, position)) AS theme FROM sims "
    " WHERE category_set = 'email_theme' AND similarity > 0 GROUP BY text), "
    f"themed AS (SELECT c.*, coalesce(b.theme, (SELECT k.theme FROM theme_keywords k WHERE contains("
    f"{norm('c.subject')} || ' ' || {norm('c.campaign')}, k.keyword) ORDER BY k.check_order, k.keyword LIMIT 1), "
    f"'unknown') AS theme FROM cur c LEFT JOIN best b ON b.text = {_EMAIL_TEXT.replace('template', 'c.template').replace('subject', 'c.subject')})"
)

DERIVE_THEME_SQL = _with("SELECT event_id, theme FROM themed", _THEMED_CTES)

TOP_CLICKED_THEMES_SQL = _with(
    "SELECT theme, clicks, CAST(row_number() OVER (ORDER BY clicks DESC, theme) AS INTEGER) AS rank FROM ("
    " SELECT theme, count(*) AS clicks FROM themed WHERE outcome = 1 AND theme <> 'unknown' GROUP BY theme "
    " ORDER BY clicks DESC, theme LIMIT 5) ORDER BY rank", _THEMED_CTES)

TRAINING_PLAN_SQL = _with(
    "SELECT t.rank, t.theme, t.clicks, (SELECT g.text FROM guidance_library g WHERE g.kind = 'course' "
    " AND g.topic = t.theme ORDER BY g.position LIMIT 1) AS course, "
    " coalesce((SELECT list(g.text ORDER BY g.position) FROM guidance_library g WHERE g.kind = 'theme_action' "
    " AND g.topic = t.theme), []) AS actions FROM ("
    " SELECT theme, clicks, CAST(row_number() OVER (ORDER BY clicks DESC, theme) AS INTEGER) AS rank FROM ("
    "  SELECT theme, count(*) AS clicks FROM themed WHERE outcome = 1 AND theme <> 'unknown' GROUP BY theme "
    "  ORDER BY clicks DESC, theme LIMIT 5)) t ORDER BY t.rank", _THEMED_CTES)


def _top3(field: str) -> str:
    v = strip(field)
    return (
        f"SELECT employee_key, '{field}' AS field, value, row_number() OVER (PARTITION BY employee_key "
        f"ORDER BY count(*) DESC, value) AS rk FROM (SELECT employee_key, {v} AS value FROM themed "
        f"WHERE outcome = 1 AND employee_key IS NOT NULL) WHERE value IS NOT NULL AND value <> '' "
        f"AND lower(value) NOT IN ('nan', 'none', 'unknown') GROUP BY employee_key, value"
    )


_TOP_CLICKED_CTES = (
    _THEMED_CTES + ", ranked_values AS (" + " UNION ALL ".join(_top3(f) for f in ("theme", "subject", "template",
                                                                                   "campaign")) + "), "
    "clickers AS (SELECT DISTINCT employee_key FROM themed WHERE outcome = 1 AND employee_key IS NOT NULL), "
    "top_clicked AS (SELECT c.employee_key, " + ", ".join(
        f"coalesce(max(r.value) FILTER (WHERE r.field = '{f}' AND r.rk = {i}), '') AS {f}_{i}"
        for f in ("theme", "subject", "template", "campaign") for i in (1, 2, 3))
    + " FROM clickers c LEFT JOIN ranked_values r ON r.employee_key = c.employee_key GROUP BY c.employee_key)"
)

EMPLOYEE_TOP_CLICKED_SQL = _with("SELECT * FROM top_clicked", _TOP_CLICKED_CTES)

_PROFILE_CTES = (
    _TOP_CLICKED_CTES + ", "
    f"emp_counts AS (SELECT employee_key, {COUNTS}, "
    f" coalesce(arg_max({strip('department')}, (sent_at, event_id)) FILTER (WHERE department IS NOT NULL), '') "
    f"  AS department, "
    f" coalesce(arg_max({strip('city')}, (sent_at, event_id)) FILTER (WHERE city IS NOT NULL), '') AS city "
    f" FROM cur WHERE employee_key IS NOT NULL GROUP BY employee_key), "
    f"profiles AS (SELECT e.employee_key, e.department, e.city, {metric_select()}, "
    f" coalesce(t.theme_1, '') AS top_clicked_theme_1, coalesce(t.theme_2, '') AS top_clicked_theme_2, "
    f" coalesce(t.theme_3, '') AS top_clicked_theme_3 FROM emp_counts e LEFT JOIN top_clicked t USING (employee_key))"
)

EMPLOYEE_PROFILES_SQL = _with("SELECT * FROM profiles", _PROFILE_CTES)

EMPLOYEE_PROFILE_SQL = _with(
    "SELECT *, true AS personal_information_hidden FROM profiles WHERE employee_key = 'ff5eed00-q'", _PROFILE_CTES)

TOP_RISKY_EMPLOYEES_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, employee_key) AS INTEGER) AS rank, employee_key, "
    "risk_score, total_events, clicked_count, reported_count FROM profiles "
    "ORDER BY risk_score DESC, employee_key LIMIT 10", _PROFILE_CTES)

FIND_EMPLOYEES_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, clicked_count DESC, total_events DESC, employee_key) "
    "AS INTEGER) AS rank, employee_key, city, department, risk_score, clicked_count, total_events FROM profiles "
    "WHERE contains(lower(city), 'bristol') "
    "ORDER BY risk_score DESC, clicked_count DESC, total_events DESC, employee_key LIMIT 10", _PROFILE_CTES)

TOP_RISK_DRIVERS_SQL = _with(
    "SELECT event_id, " + ", ".join(
        f"list_sort(drv, 'ASC')[{i}][3] AS driver_{i}, -list_sort(drv, 'ASC')[{i}][1] AS score_{i}" for i in (1, 2, 3))
    + " FROM (SELECT e.event_id, list((-round(coalesce(s.similarity, 0.0), 4), s.position, s.category)) AS drv "
      " FROM (SELECT event_id, " + _EMAIL_TEXT + " AS text FROM cur) e JOIN sims s ON s.text = e.text "
      " WHERE s.category_set = 'email_theme' GROUP BY e.event_id)", _TEXT_SIM_CTES)

REFERENCE_SQL.update({
    "category_similarity": CATEGORY_SIMILARITY_SQL,
    "email_theme_scores": EMAIL_THEME_SCORES_SQL,
    "business_function_scores": BUSINESS_FUNCTION_SCORES_SQL,
    "derive_theme": DERIVE_THEME_SQL,
    "top_clicked_themes": TOP_CLICKED_THEMES_SQL,
    "training_plan": TRAINING_PLAN_SQL,
    "employee_top_clicked": EMPLOYEE_TOP_CLICKED_SQL,
    "employee_profiles": EMPLOYEE_PROFILES_SQL,
    "employee_profile": EMPLOYEE_PROFILE_SQL,
    "top_risky_employees": TOP_RISKY_EMPLOYEES_SQL,
    "find_employees": FIND_EMPLOYEES_SQL,
    "top_risk_drivers": TOP_RISK_DRIVERS_SQL,
})
