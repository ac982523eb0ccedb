"""Reference SQL (DuckDB dialect) for the export jobs, over a view ``rec_exports``."""

from __future__ import annotations

_NA_NULL = """
select run_id, user_id, item_id, nullif(asin, 'N/A') as asin, nullif(title, 'N/A') as title,
  nullif(product_group, 'N/A') as product_group, predicted_rating
from rec_exports
"""

READ_RECOMMENDATIONS_CSV_SQL = _NA_NULL
EXPORT_CSV_ROUNDTRIP_SQL = _NA_NULL

EXPORT_BASE = """
with top as (
  select * from (
    select run_id, title, count(*) as n,
      row_number() over (partition by run_id order by count(*) desc, title) as rank
    from rec_exports where title is not null and title <> 'N/A' group by run_id, title)
  where rank <= 10
),
ordered as (
  select *, row_number() over (partition by run_id order by user_id, predicted_rating desc nulls last,
    item_id, asin nulls last, title nulls last, product_group nulls last) as pos
  from rec_exports
),
pairs as (
  select o.run_id, o.title,
    case when o.product_group is null or o.product_group = 'N/A' then 'N/A' else o.product_group end as product_group,
    min(o.pos) as first_seen
  from ordered o join top t on o.run_id = t.run_id and o.title = t.title
  group by all
),
resolved as (select run_id, title, arg_max(product_group, first_seen) as product_group from pairs group by all),
sample as (
  select run_id, exported_at, user_id, item_id, asin, title, product_group, predicted_rating from (
    select *, row_number() over (partition by run_id order by
      ('0x' || substr(md5('42|' || user_id || '|' || item_id), 1, 8))::bigint, predicted_rating desc nulls last,
      user_id, item_id, asin nulls last, title nulls last, product_group nulls last) as rn
    from rec_exports) where rn <= 1000
)
"""

TOP_TITLES_SQL = EXPORT_BASE + "select run_id, cast(rank as integer) as rank, title, n from top"
TOP_TITLE_GROUPS_SQL = EXPORT_BASE + "select * from pairs"
RESOLVE_TITLE_GROUP_SQL = EXPORT_BASE + "select * from resolved"
TOP_PRODUCTS_REPORT_SQL = EXPORT_BASE + """
select t.run_id, cast(t.rank as integer) as rank, t.title, coalesce(r.product_group, 'N/A') as product_group, t.n,
  t.title || ' (' || coalesce(r.product_group, 'N/A') || ')' as label
from top t left join resolved r using (run_id, title)
"""
EXPORT_REPORT_SQL = TOP_PRODUCTS_REPORT_SQL
SAMPLE_ROWS_SQL = EXPORT_BASE + "select * from sample"
SCORE_MATRIX_SQL = """
select run_id, user_id, item_id, coalesce(avg(predicted_rating), 0) as score from rec_exports group by all
"""
HEATMAP_MATRIX_SQL = EXPORT_BASE + """
select run_id, user_id, item_id, coalesce(avg(predicted_rating), 0) as score from sample group by all
"""

EXPORT_INTEGRITY_SQL = """
with pairs as (select run_id, user_id, item_id, count(*) as c from rec_exports group by all),
users as (
  select run_id, count(*) as users, count(*) filter (where items < 10) as short_lists
  from (select run_id, user_id, count(*) as items from pairs group by all) group by run_id
),
ia as (select distinct run_id, item_id, asin from rec_exports),
conf as (
  select run_id, count(*) as n from (select run_id, item_id from ia group by all having count(*) >= 2) group by run_id
  union all
  select run_id, count(*) from (select run_id, asin from ia group by all having count(*) >= 2) group by run_id
),
d as (select run_id, count(*) as d from (select distinct * from rec_exports) group by run_id)
select r.run_id, count(*) as rows,
  any_value(u.users) as users,
  (select count(distinct item_id) from rec_exports x where x.run_id = r.run_id) as items,
  count(*) - any_value(d.d) as duplicate_rows,
  (select count(*) from pairs p where p.run_id = r.run_id and p.c >= 2) as repeated_pairs,
  count(*) filter (where title is null or title = 'N/A') as missing_title,
  count(*) filter (where predicted_rating is null) as null_scores,
  coalesce((select sum(n) from conf c where c.run_id = r.run_id), 0) as id_conflicts,
  any_value(u.short_lists) as short_lists,
  count(*) filter (where user_id = item_id) as self_recs
from rec_exports r join users u using (run_id) join d using (run_id)
group by r.run_id
"""

EXPORT_SCORE_SUMMARY_SQL = """
select run_id, max(exported_at) as exported_at, count(*) as rows,
  min(predicted_rating) as min_score, max(predicted_rating) as max_score, avg(predicted_rating) as mean_score,
  count(*) filter (where (title is null or title = 'N/A') and (product_group is null or product_group = 'N/A'))
    as no_metadata,
  (select count(*) from (
     select user_id, predicted_rating from rec_exports x where x.run_id = r.run_id
     group by all having count(distinct item_id) >= 2)) as tied_pairs
from rec_exports r group by run_id
"""
