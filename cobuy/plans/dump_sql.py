"""Reference SQL (DuckDB dialect) stating what the dump jobs return.

Each constant is a complete query over views named ``dump_files`` and
``dump_lines``. They express the same rules in the simplest possible way
(whole-file windows, no bucketing) and serve as test oracles for the Spark
jobs in :mod:`cobuy.plans.dump_jobs`.
"""

from __future__ import annotations

from ..functions.text import WHITESPACE

_WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

# Records, their fields, the catalog, the links and the ID dictionary.
DUMP_BASE = f"""
with lines as (
  select file_id, line_no, trim(value, {_WS_CHARS}) as s from dump_lines
),
tagged as (
  select *, coalesce(
      max(case when starts_with(s, 'Id:') then line_no end)
        over (partition by file_id order by line_no rows between unbounded preceding and current row),
      min(line_no) over (partition by file_id)) as rec_line
  from lines
),
raw_fields as (
  select file_id, rec_line as line_no,
    bool_or(starts_with(s, 'Id:')) as opened,
    arg_max(regexp_extract(s, '^ASIN:\\s*(\\S+)', 1), line_no)
      filter (where starts_with(s, 'ASIN:') and regexp_matches(s, '^ASIN:\\s*\\S')) as asin,
    arg_max(regexp_extract(s, '^title:\\s*(.*)', 1), line_no) filter (where starts_with(s, 'title:')) as title,
    arg_max(regexp_extract(s, '^group:\\s*(.*)', 1), line_no) filter (where starts_with(s, 'group:')) as product_group,
    arg_max(s, line_no) filter (where regexp_matches(s, '^similar:\\s*\\d+\\s+')) as sim_line,
    count(*) as n_lines
  from tagged group by file_id, rec_line
),
fields as (
  select file_id, line_no, opened, asin, title, product_group,
    try_cast(regexp_extract(sim_line, '^similar:\\s*(\\d+)\\s+(.*)', 1) as integer) as declared,
    case when sim_line is null then []::varchar[]
         else regexp_extract_all(regexp_extract(sim_line, '^similar:\\s*(\\d+)\\s+(.*)', 2), '\\S+') end as targets
  from raw_fields
),
keyed as (
  select file_id, line_no, asin, title, product_group, targets from fields where asin is not null
),
filled as (
  select file_id, line_no, asin,
    coalesce(nullif(title, ''), 'N/A') as title,
    coalesce(nullif(product_group, ''), 'N/A') as product_group
  from keyed
),
ordered as (
  select f.*, m.snapshot_at from filled f left join dump_files m using (file_id)
),
catalog_src as (
  select asin, title, product_group, file_id, snapshot_at from (
    select *, row_number() over (partition by asin order by snapshot_at desc, file_id desc, line_no desc) as rn
    from ordered) where rn = 1
),
catalog as (select asin, title, product_group from catalog_src),
links as (
  select asin as src, unnest(targets) as dst, file_id, line_no,
         cast(generate_subscripts(targets, 1) as integer) as pos
  from keyed
),
vertices as (select src as asin from links union select dst from links),
dictionary as (select asin, cast(row_number() over (order by asin) - 1 as integer) as id from vertices),
encoded as (
  select u.id as user_id, i.id as item_id
  from links l join dictionary u on l.src = u.asin join dictionary i on l.dst = i.asin
),
interactions as (select user_id, item_id, 1.0::double as rating from encoded)
"""

FRAME_RECORDS_SQL = f"""
with lines as (
  select file_id, line_no, trim(value, {_WS_CHARS}) as s from dump_lines
),
tagged as (
  select *, coalesce(
      max(case when starts_with(s, 'Id:') then line_no end)
        over (partition by file_id order by line_no rows between unbounded preceding and current row),
      min(line_no) over (partition by file_id)) as rec_line
  from lines
)
select file_id, rec_line as line_no, cast(count(*) as integer) as n_lines, list(s order by line_no) as lines
from tagged group by file_id, rec_line
"""

RECORD_KEYS_SQL = DUMP_BASE + "select file_id, line_no, asin from fields"
RECORD_ATTRIBUTES_SQL = DUMP_BASE + "select file_id, line_no, title, product_group from fields"
RECORD_SIMILAR_SQL = DUMP_BASE + "select file_id, line_no, declared, targets from fields"
KEYED_PRODUCTS_SQL = DUMP_BASE + "select * from keyed"
FILL_MISSING_SQL = DUMP_BASE + "select * from filled"
BUILD_CATALOG_SQL = DUMP_BASE + "select * from catalog"
EXPLODE_LINKS_SQL = DUMP_BASE + "select * from links"
LINK_VERTICES_SQL = DUMP_BASE + "select * from vertices"
ASSIGN_IDS_SQL = DUMP_BASE + "select * from dictionary"
ENCODE_LINKS_SQL = DUMP_BASE + "select * from encoded"
TO_INTERACTIONS_SQL = DUMP_BASE + "select * from interactions"

DANGLING_TARGETS_SQL = DUMP_BASE + """
select dst as asin, count(*) as in_links, count(distinct src) as sources
from links where dst not in (select asin from catalog) group by dst
"""

ISOLATED_PRODUCTS_SQL = DUMP_BASE + """
select asin, title, product_group from catalog where asin not in (select asin from vertices)
"""

REPEATED_KEYS_SQL = DUMP_BASE + """
, o as (select k.asin, k.file_id, k.line_no, m.snapshot_at from keyed k left join dump_files m using (file_id))
select asin, count(*) as records, count(distinct file_id) as files,
  arg_max(file_id, (snapshot_at, file_id, line_no)) as last_file_id,
  arg_max(line_no, (snapshot_at, file_id, line_no)) as last_line_no
from o group by asin having count(*) >= 2
"""

LINK_QUALITY_SQL = DUMP_BASE + """
select
  (select count(*) from links) as links,
  (select count(*) from (select distinct src, dst from links)) as distinct_pairs,
  (select count(*) from links) - (select count(*) from (select distinct src, dst from links)) as repeated_links,
  (select count(*) from links where src = dst) as self_links,
  (select count(distinct src) from links) as sources,
  (select count(distinct dst) from links) as targets,
  (select count(*) from vertices) as vertices,
  (select count(*) from catalog) as catalog_keys,
  (select count(distinct dst) from links where dst not in (select asin from catalog)) as dangling_targets,
  (select count(*) from catalog where asin not in (select asin from vertices)) as isolated_products
"""

VERTEX_DEGREES_SQL = DUMP_BASE + """
select d.asin, d.id,
  (select count(*) from links l where l.src = d.asin) as out_links,
  (select count(*) from links l where l.dst = d.asin) as in_links,
  (select count(distinct dst) from links l where l.src = d.asin) as out_distinct,
  (select count(distinct src) from links l where l.dst = d.asin) as in_distinct
from dictionary d
"""

SIMILAR_COUNT_MISMATCH_SQL = DUMP_BASE + """
select file_id, line_no, asin, declared, cast(len(targets) as integer) as listed
from fields where asin is not null and declared is not null and declared <> len(targets)
"""

UNKEYED_RECORDS_QUARANTINE_SQL = f"""
with lines as (
  select file_id, line_no, trim(value, {_WS_CHARS}) as s from dump_lines
),
tagged as (
  select *, max(case when starts_with(s, 'Id:') then line_no end)
        over (partition by file_id order by line_no rows between unbounded preceding and current row) as rec_line
  from lines
)
select file_id, rec_line as line_no, list(s order by line_no) as lines
from tagged where rec_line is not null
group by file_id, rec_line
having count(*) filter (where starts_with(s, 'ASIN:') and regexp_matches(s, '^ASIN:\\s*\\S')) = 0
"""

DUMP_VALIDATION_SQL = DUMP_BASE + """
, totals as (
  select file_id, try_cast(regexp_extract(arg_min(s, line_no), '^Total items:\\s*(\\d+)', 1) as bigint) as declared_total
  from lines where starts_with(s, 'Total items:') group by file_id
),
per_file as (
  select file_id,
    count(*) filter (where opened) as id_records,
    count(*) filter (where asin is not null) as keyed_records,
    count(*) filter (where opened and asin is null) as unkeyed_records,
    count(*) filter (where asin is not null and declared is not null and declared <> len(targets)) as similar_mismatches
  from fields group by file_id
)
select m.file_id, t.declared_total,
  coalesce(p.id_records, 0) as id_records, coalesce(p.keyed_records, 0) as keyed_records,
  coalesce(p.unkeyed_records, 0) as unkeyed_records, coalesce(p.similar_mismatches, 0) as similar_mismatches,
  coalesce(t.declared_total = coalesce(p.id_records, 0), false) as total_ok
from dump_files m left join totals t using (file_id) left join per_file p using (file_id)
"""

LATE_FILES_SQL = """
select a.file_id, a.path, a.snapshot_at, a.delivered_at, count(*) as overtaken_by
from dump_files a join dump_files b
  on (b.snapshot_at, b.file_id) > (a.snapshot_at, a.file_id) and b.delivered_at < a.delivered_at
group by all
"""

CATALOG_AS_OF_SQL = DUMP_BASE.replace(
    "ordered as (\n  select f.*, m.snapshot_at from filled f left join dump_files m using (file_id)\n)",
    "ordered as (\n  select f.*, m.snapshot_at from filled f join dump_files m using (file_id)\n"
    "  where m.snapshot_at <= timestamp '2026-04-01 00:00:00'\n)",
) + "select * from catalog_src"

CATALOG_MERGE_SQL = DUMP_BASE + "select * from catalog_src"

CATALOG_HISTORY_SQL = DUMP_BASE + """
, per_file as (
  select asin, file_id, snapshot_at,
    arg_max(title, line_no) as title, arg_max(product_group, line_no) as product_group
  from ordered group by asin, file_id, snapshot_at
),
seq as (
  select *, lag(file_id) over w as prev_file, lag(title) over w as prev_title, lag(product_group) over w as prev_group
  from per_file window w as (partition by asin order by snapshot_at, file_id)
),
versions as (
  select * from seq
  where prev_file is null or prev_title is distinct from title or prev_group is distinct from product_group
)
select asin, snapshot_at as valid_from, file_id, title, product_group,
  row_number() over (partition by asin order by snapshot_at desc, file_id desc) = 1 as is_current
from versions
"""

DUMP_INGEST_SQL = DUMP_BASE + """
select coalesce(c.asin, d.asin) as asin, c.title, c.product_group, d.id
from catalog c full outer join dictionary d on c.asin = d.asin
"""

# Keys linked in files delivered before the cutoff keep their IDs; the others follow in key order.
DUMP_INGEST_MERGE_SQL = DUMP_BASE + """
, first_seen as (
  select asin, bool_or(delivered_at < timestamp '2026-04-15 00:00:00') as known from (
    select src as asin, file_id from links union all select dst, file_id from links
  ) join dump_files using (file_id) group by asin
),
kept as (select asin, cast(row_number() over (order by not known, asin) - 1 as integer) as id from first_seen)
select coalesce(c.asin, k.asin) as asin, c.title, c.product_group, k.id
from catalog c full outer join kept k on c.asin = k.asin
"""
