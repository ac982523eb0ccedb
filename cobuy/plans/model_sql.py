"""Reference SQL (DuckDB dialect) for the split and the stand-in model jobs.

Built on :data:`cobuy.plans.dump_sql.DUMP_BASE`; ``h(s)`` below is the integer
value of the first eight hex digits of md5(s), and a stand-in factor is
``h('u|<id>|<j>') / 2**32`` (``i|`` for items), j = 0..9.
"""

from __future__ import annotations

from .dump_sql import DUMP_BASE

_PAIR_HASH = "('0x' || substr(md5('42|' || user_id || '|' || item_id), 1, 8))::bigint"

MODEL_BASE = DUMP_BASE + f"""
, split as (
  select user_id, item_id, rating,
    case when {_PAIR_HASH} % 100 < 80 then 'train' else 'test' end as side
  from interactions
),
train as (select user_id, item_id, rating from split where side = 'train'),
test as (select user_id, item_id, rating from split where side = 'test'),
uf as (
  select user_id, list(('0x' || substr(md5('u|' || user_id || '|' || j), 1, 8))::bigint / 4294967296.0 order by j) as f
  from (select distinct user_id from interactions), range(10) t(j) group by user_id
),
itf as (
  select item_id, list(('0x' || substr(md5('i|' || item_id || '|' || j), 1, 8))::bigint / 4294967296.0 order by j) as f
  from (select distinct item_id from interactions), range(10) t(j) group by item_id
),
scores as (
  select u.user_id, i.item_id, list_dot_product(u.f, i.f) as rating from uf u, itf i
),
ranked as (
  select *, row_number() over (partition by user_id order by rating desc, item_id) as rank from scores
),
top_k as (
  select user_id, list({{'item_id': item_id, 'rating': rating}} order by rank) as recommendations
  from ranked where rank <= 10 group by user_id
),
flat as (select user_id, cast(rank as integer) as rank, item_id, rating as predicted_rating from ranked where rank <= 10),
decoded as (
  select f.user_id, f.rank, f.item_id, coalesce(d.asin, 'N/A') as asin, f.predicted_rating
  from flat f left join dictionary d on f.item_id = d.id
),
enriched as (
  select d.user_id, d.item_id, d.asin, coalesce(c.title, 'N/A') as title,
    coalesce(c.product_group, 'N/A') as product_group, d.predicted_rating, d.rank
  from decoded d left join catalog c on d.asin = c.asin
)
"""

SPLIT_INTERACTIONS_SQL = MODEL_BASE + "select * from split"

COLD_TEST_PAIRS_SQL = MODEL_BASE + """
select user_id, item_id,
  user_id not in (select user_id from train) as cold_user,
  item_id not in (select item_id from train) as cold_item
from test
where user_id not in (select user_id from train) or item_id not in (select item_id from train)
"""

SCORE_PAIRS_SQL = MODEL_BASE.replace(
    "from (select distinct user_id from interactions), range(10)",
    "from (select distinct user_id from train), range(10)",
).replace(
    "from (select distinct item_id from interactions), range(10)",
    "from (select distinct item_id from train), range(10)",
) + """
select t.user_id, t.item_id, t.rating, list_dot_product(u.f, i.f) as prediction
from test t join uf u on t.user_id = u.user_id join itf i on t.item_id = i.item_id
"""

RMSE_SQL = "with sp as (" + SCORE_PAIRS_SQL + ") select sqrt(avg((rating - prediction) ^ 2)) as rmse, count(*) as n from sp"

RECOMMEND_TOP_K_SQL = MODEL_BASE + "select * from top_k"

RECOMMEND_FOR_USERS_SQL = MODEL_BASE + """
select * from top_k where user_id in (select user_id from uf order by user_id limit 10)
"""

FLATTEN_RECOMMENDATIONS_SQL = MODEL_BASE + "select * from flat"
DECODE_ITEMS_SQL = MODEL_BASE + "select * from decoded"
ENRICH_RECOMMENDATIONS_SQL = MODEL_BASE + (
    "select user_id, item_id, asin, title, product_group, predicted_rating from enriched"
)
RECOMMEND_EXPORT_STANDIN_SQL = MODEL_BASE + """
select user_id, item_id, asin, title, product_group, predicted_rating from enriched
where user_id in (select user_id from uf order by user_id limit 10)
"""
