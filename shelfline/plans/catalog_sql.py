"""Independent SQL statements of what several catalogue jobs compute.

They are written for an embedded SQL engine over the same tables (registered as views named
like the tables) and serve as cross-checks of the DataFrame jobs in the tests. The cleaning rules
are restated from their definitions rather than translated from the Spark expressions.
"""

from __future__ import annotations

# Unicode whitespace as Python's str.strip() sees it, spelled for an RE2 regular expression.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
          "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
RAW = ["url", "types", "name", "desc_snippet", "recent_reviews", "all_reviews", "release_date",
       "developer", "publisher", "popular_tags", "game_details", "languages", "achievements", "genre",
       "game_description", "mature_content", "minimum_requirements", "recommended_requirements",
       "original_price", "discount_price"]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _amount(x: str) -> str:
    a = f"replace(substr({_strip(x)}, 2), ',', '')"
    a = _strip(a)
    for _ in range(2):
        a = rf"regexp_replace({a}, '(\d)_(\d)', '\1\2', 'g')"
    return a


def _price(x: str) -> str:
    a = _amount(x)
    number = rf"regexp_full_match({a}, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)')"
    value = f"TRY_CAST({a} AS DOUBLE)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN lower({_strip(x)}) IN ('free', 'free to play', 'play for free!') THEN 0.0 "
            f"WHEN starts_with({_strip(x)}, '$') AND {number} AND NOT isnan({value}) THEN {value} END)")


SCORED = r"^([^,]+),\((,*\d[\d,]*)\)[^\n]*?(\d+)%"
SPARSE = r"^(\d+) user reviews?,-" + WS + "*Need more"


def _review(x: str, part: str) -> str:
    t = _strip(x)
    scored = {
        "summary": _strip(f"regexp_extract({t}, '{SCORED}', 1)"),
        "count": f"TRY_CAST(replace(regexp_extract({t}, '{SCORED}', 2), ',', '') AS BIGINT)",
        "positive_pct": f"TRY_CAST(regexp_extract({t}, '{SCORED}', 3) AS BIGINT)",
    }[part]
    sparse = {
        "summary": "'Insufficient reviews'",
        "count": f"TRY_CAST(regexp_extract({t}, '{SPARSE}', 1) AS BIGINT)",
        "positive_pct": "CAST(NULL AS BIGINT)",
    }[part]
    return (f"(CASE WHEN regexp_matches({t}, '{SCORED}') THEN {scored} "
            f"WHEN regexp_matches({t}, '{SPARSE}') THEN {sparse} END)")


def _date(x: str) -> str:
    t = f"regexp_replace({x}, '{WS}+', ' ', 'g')"
    d = (rf"(CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} \d{{1,2}}, \d{{4}}') "
         f"THEN CAST(try_strptime({t}, '%b %d, %Y') AS DATE) END)")
    return f"(CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN CAST({d} AS TIMESTAMP) END)"


def _list(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda s: {_strip('s')}), "
            "lambda s: s <> '')")


def _tokens_null() -> str:
    cols = ", ".join(f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW)
    return f"SELECT export_id, line_no, {cols} FROM catalog_records"


def _clean() -> str:
    reviews = ", ".join(f"{_review(c, part)} AS {p}_review_{part}"
                        for c, p in (("recent_reviews", "recent"), ("all_reviews", "all"))
                        for part in ("summary", "count", "positive_pct"))
    return f"""SELECT export_id, line_no, url, types, name, desc_snippet, {_date('release_date')} AS release_date,
  developer, publisher, {_list('popular_tags')} AS popular_tags, {_list('game_details')} AS game_details,
  {_list('languages')} AS languages, TRY_CAST(TRY_CAST(achievements AS DOUBLE) AS BIGINT) AS achievements,
  {_list('genre')} AS genre, game_description, coalesce(mature_content, '') AS mature_content,
  minimum_requirements, recommended_requirements, {_price('original_price')} AS original_price,
  {_price('discount_price')} AS discount_price, coalesce({_price('original_price')} = 0.0, false) AS is_free,
  {reviews}
FROM tokens_null WHERE types IS NOT NULL"""


KEY_PATTERN = r"/(app|bundle|sub)/([0-9]+)"
_KIND = f"CASE WHEN TRY_CAST(regexp_extract(url, '{KEY_PATTERN}', 2) AS BIGINT) IS NOT NULL THEN regexp_extract(url, '{KEY_PATTERN}', 1) END"
_ID = f"TRY_CAST(NULLIF(regexp_extract(url, '{KEY_PATTERN}', 2), '') AS BIGINT)"

BASE_CTES = f"""WITH tokens_null AS ({_tokens_null()}),
clean AS ({_clean()}),
keyed AS (SELECT {_KIND} AS listing_kind, {_ID} AS listing_id, e.exported_at, c.*
          FROM clean c JOIN catalog_exports e USING (export_id)),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_kind, listing_id
                               ORDER BY exported_at DESC, line_no DESC, export_id DESC) AS rn
  FROM keyed WHERE listing_id IS NOT NULL) WHERE rn = 1)
"""

DROPPED_COUNT_SQL = BASE_CTES + """SELECT count(*)::BIGINT AS rows_in, count_if(types IS NULL)::BIGINT AS rows_dropped,
  (count(*) - count_if(types IS NULL))::BIGINT AS rows_kept FROM tokens_null"""

NORMALIZE_PRICES_SQL = BASE_CTES + "SELECT export_id, line_no, original_price, discount_price FROM clean"

RELEASE_DATES_SQL = BASE_CTES + """SELECT c.export_id, c.line_no, c.release_date,
  (t.release_date IS NOT NULL AND c.release_date IS NULL) AS invalid
FROM clean c POSITIONAL JOIN (SELECT release_date FROM tokens_null WHERE types IS NOT NULL) t"""

EXPAND_REVIEWS_SQL = BASE_CTES + """SELECT export_id, line_no, recent_review_summary, recent_review_count,
  recent_review_positive_pct, all_review_summary, all_review_count, all_review_positive_pct FROM clean"""

SPLIT_LISTS_SQL = BASE_CTES + """SELECT export_id, line_no, array_to_string(popular_tags, '|') AS popular_tags,
  array_to_string(game_details, '|') AS game_details, array_to_string(languages, '|') AS languages,
  array_to_string(genre, '|') AS genre FROM clean"""

LISTING_KEY_SQL = f"""SELECT url, {_KIND} AS listing_kind, {_ID} AS listing_id, count(*)::BIGINT AS n_records
FROM catalog_records WHERE url IS NOT NULL GROUP BY url"""

DEDUP_RECORDS_SQL = """WITH counted AS (SELECT export_id FROM (
  SELECT export_id, row_number() OVER (PARTITION BY file_name, exported_at ORDER BY delivered_at, export_id) AS r
  FROM catalog_exports) WHERE r = 1)
SELECT DISTINCT ON (export_id, line_no) export_id, line_no, url, types, name, recent_reviews, all_reviews,
  release_date, popular_tags, game_details, languages, achievements, genre, mature_content,
  original_price, discount_price
FROM catalog_records WHERE export_id IN (SELECT export_id FROM counted)"""

LATEST_KEYS_SQL = BASE_CTES + """SELECT listing_kind, listing_id, export_id, line_no, exported_at, url, types, name,
  original_price, discount_price, is_free, all_review_summary, all_review_count, all_review_positive_pct
FROM latest"""

GENRE_COUNTS_SQL = BASE_CTES + """SELECT g AS genre, count(*)::BIGINT AS listings, count_if(is_free)::BIGINT AS free_listings,
  avg(all_review_positive_pct) AS avg_positive_pct
FROM (SELECT unnest(list_distinct(genre)) AS g, is_free, all_review_positive_pct FROM latest) GROUP BY g"""

TAG_PAIR_COUNTS_SQL = BASE_CTES + """, tags AS (SELECT listing_kind, listing_id, unnest(list_distinct(popular_tags)) AS t FROM latest)
SELECT a.t AS tag_a, b.t AS tag_b, count(*)::BIGINT AS listings
FROM tags a JOIN tags b ON a.listing_kind = b.listing_kind AND a.listing_id = b.listing_id AND a.t < b.t
GROUP BY a.t, b.t"""

PRICE_CHANGE_EVENTS_SQL = BASE_CTES + """, counted AS (SELECT export_id FROM (
  SELECT export_id, row_number() OVER (PARTITION BY file_name, exported_at ORDER BY delivered_at, export_id) AS r
  FROM catalog_exports) WHERE r = 1),
obs AS (SELECT * EXCLUDE (rn) FROM (SELECT listing_kind, listing_id, export_id, exported_at, original_price,
    row_number() OVER (PARTITION BY listing_kind, listing_id, export_id ORDER BY line_no DESC) AS rn
  FROM keyed WHERE listing_id IS NOT NULL AND export_id IN (SELECT export_id FROM counted)) WHERE rn = 1),
linked AS (SELECT *, lag(original_price) OVER (PARTITION BY listing_kind, listing_id ORDER BY exported_at, export_id) AS old_price FROM obs)
SELECT listing_kind, listing_id, export_id, exported_at, old_price, original_price AS new_price
FROM linked WHERE old_price IS NOT NULL AND original_price IS NOT NULL AND old_price <> original_price"""

LISTING_HISTORY_SQL = BASE_CTES + """, rows AS (SELECT *, lag(struct_pack(original_price, discount_price, is_free, all_review_summary))
    OVER (PARTITION BY listing_kind, listing_id ORDER BY exported_at, line_no, export_id) AS prev
  FROM keyed WHERE listing_id IS NOT NULL),
starts AS (SELECT * FROM rows WHERE prev IS NULL OR prev.original_price IS DISTINCT FROM original_price
    OR prev.discount_price IS DISTINCT FROM discount_price OR prev.is_free IS DISTINCT FROM is_free
    OR prev.all_review_summary IS DISTINCT FROM all_review_summary)
SELECT listing_kind, listing_id,
  row_number() OVER (PARTITION BY listing_kind, listing_id ORDER BY exported_at, line_no, export_id) AS version_no,
  exported_at AS valid_from,
  lead(exported_at) OVER (PARTITION BY listing_kind, listing_id ORDER BY exported_at, line_no, export_id) AS valid_to,
  lead(exported_at) OVER (PARTITION BY listing_kind, listing_id ORDER BY exported_at, line_no, export_id) IS NULL
    AS is_current,
  original_price, discount_price, is_free, all_review_summary
FROM starts"""

EXPORT_QUALITY_SQL = BASE_CTES + """SELECT e.export_id, e.file_name, e.exported_at,
  coalesce(r.rows_in, 0)::BIGINT AS rows_in, coalesce(r.dropped, 0)::BIGINT AS rows_dropped,
  (coalesce(r.rows_in, 0) - coalesce(r.dropped, 0))::BIGINT AS rows_out
FROM catalog_exports e LEFT JOIN (SELECT export_id, count(*) AS rows_in, count_if(types IS NULL) AS dropped
  FROM tokens_null GROUP BY export_id) r USING (export_id)"""

LOAD_RUN_SUMMARY_SQL = """SELECT export_id, count(*)::BIGINT AS attempts, count_if(status = 'failed')::BIGINT AS failures,
  coalesce(bool_or(status = 'succeeded'), false) AS succeeded, bool_or(finished_at IS NULL) AS stopped,
  min(started_at) AS first_started,
  coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6, 0.0)::DOUBLE AS run_seconds
FROM load_runs GROUP BY export_id"""
