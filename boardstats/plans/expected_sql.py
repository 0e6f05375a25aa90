"""DuckDB statements that state independently what some jobs return.

Each constant is one query over the landed tables registered as views under
their own names (roster_pages, archive_fetches, archive_entries,
stats_batches, labelled_positions). Tests run them next to the Spark jobs
and compare the rows.
"""

from __future__ import annotations

# Rated games: JSON object, rated is the JSON boolean true, uuid and pgn are JSON strings.
RATED_GAMES_SQL = """
with e as (
  select distinct fetch_id, entry_no, game from archive_entries
), p as (
  select e.fetch_id, e.entry_no, e.game
  from e join archive_fetches f using (fetch_id)
  where f.status = 200 and json_valid(e.game) and json_type(e.game) = 'OBJECT'
)
select fetch_id, entry_no, json_extract_string(game, '$.uuid') as uuid, json_extract_string(game, '$.pgn') as pgn
from p
where json_type(game, '$.rated') = 'BOOLEAN' and json_extract(game, '$.rated')::boolean
  and json_type(game, '$.uuid') = 'VARCHAR' and json_type(game, '$.pgn') = 'VARCHAR'
"""

# Outcome of every rated game from its Result tag, or the final result token.
GAME_OUTCOME_SQL = f"""
with r as ({RATED_GAMES_SQL}), t as (
  select fetch_id, entry_no, uuid,
    case when regexp_matches(pgn, '(?m)^[ \\t]*\\[Result[ \\t]+"([^"\\r\\n]*)"[ \\t]*\\][ \\t]*\\r?$')
         then regexp_extract(pgn, '(?m)^[ \\t]*\\[Result[ \\t]+"([^"\\r\\n]*)"[ \\t]*\\][ \\t]*\\r?$', 1) end as result_tag,
    case when regexp_matches(pgn, '(^|\\s)(1-0|0-1|1/2-1/2|\\*)\\s*$')
         then regexp_extract(pgn, '(^|\\s)(1-0|0-1|1/2-1/2|\\*)\\s*$', 2) end as token
  from r
)
select fetch_id, entry_no, uuid, result_tag,
  (case coalesce(case when result_tag is null or result_tag = '*' then coalesce(token, result_tag) else result_tag end, '')
     when '1-0' then 1 when '0-1' then -1 else 0 end)::integer as result
from t
"""

# Flattened roster lists of every title, with 0-based ordinals.
TITLED_PLAYERS_SQL = """
select page_id, (o - 1)::integer as ordinal, title, username
from (select page_id, title, unnest(players) as username, generate_subscripts(players, 1) as o from roster_pages)
where username is not null
"""

# Names listed under two or more titles, with the title of their latest listing.
ROSTER_TITLE_CHANGES_SQL = f"""
with l as ({TITLED_PLAYERS_SQL}), j as (
  select l.username, l.title, r.fetched_at, r.page_id from l join roster_pages r using (page_id)
)
select username, list_sort(list_distinct(list(title))) as titles, count(*)::bigint as listings,
       arg_max(title, (epoch_us(fetched_at)::hugeint * 100000000000000 + page_id)) as last_title
from j group by username having count(distinct title) >= 2
"""

# Rated games with their fetch's owner and month.
_RATED_WITH_FETCH = f"""
select r.*, f.username, f.year, f.month from ({RATED_GAMES_SQL}) r join archive_fetches f using (fetch_id)
"""

# uuids landed in more than one (fetch_id, entry_no).
DUPLICATE_GAMES_SQL = f"""
select uuid, count(*)::bigint as copies, count(distinct fetch_id)::bigint as fetches,
       count(distinct username)::bigint as owners, min(pgn) <> max(pgn) as differing
from ({_RATED_WITH_FETCH}) group by uuid having count(*) > 1
"""

# Distinct games and fetches per owner and month.
PLAYER_GAME_COUNTS_SQL = f"""
select username, year, month, count(distinct uuid)::bigint as games, count(distinct fetch_id)::bigint as fetches
from ({_RATED_WITH_FETCH}) group by username, year, month
"""

# Per fetch month, one outcome per uuid.
OUTCOME_BY_MONTH_SQL = f"""
with o as ({GAME_OUTCOME_SQL}), m as (
  select distinct f.year, f.month, o.uuid, o.result
  from o join archive_fetches f using (fetch_id)
), one as (
  select year, month, uuid, any_value(result) as result from m group by year, month, uuid
)
select year, month, count(*)::bigint as games,
  count(*) filter (where result = 1)::bigint as white_wins,
  count(*) filter (where result = -1)::bigint as black_wins,
  count(*) filter (where result = 0)::bigint as other
from one group by year, month
"""

# Count-weighted merge of every statistics batch.
MERGE_STATS_SQL = """
select position, sum(total)::bigint as total,
       sum(round(result * total)::bigint)::double / sum(total)::double as result
from stats_batches group by position
"""

MIN_SUPPORT_SQL = f"select * from ({MERGE_STATS_SQL}) where total > 10"

PREVIEW_SQL = f"""
select row_number() over (order by position)::integer as rank, position, total, result
from ({MERGE_STATS_SQL}) order by position limit 5
"""

TOP_POSITIONS_SQL = f"""
select row_number() over (order by total desc, position)::integer as rank, position, total, result
from ({MERGE_STATS_SQL}) order by total desc, position limit 100
"""

SUPPORT_CURVE_SQL = f"""
with m as ({MERGE_STATS_SQL}), t as (select unnest([0, 1, 2, 5, 10, 20, 50, 100, 1000]) as threshold)
select threshold::bigint as threshold, count(m.position)::bigint as positions,
       coalesce(sum(m.total), 0)::bigint as occurrences
from t left join m on m.total > t.threshold group by threshold
"""

POSITION_MONTHLY_HISTORY_SQL = """
with m as (
  select position, year, month, sum(total)::bigint as total,
         sum(round(result * total)::bigint)::double / sum(total)::double as result
  from stats_batches group by position, year, month
)
select *, (year * 100 + month) = min(year * 100 + month) over (partition by position) as first_seen from m
"""

NEW_POSITIONS_BY_MONTH_SQL = f"""
select year, month, count(*)::bigint as positions, count(*) filter (where first_seen)::bigint as new_positions,
       sum(total)::bigint as occurrences
from ({POSITION_MONTHLY_HISTORY_SQL}) group by year, month
"""

PROBE_POSITIONS_SQL = f"""
with l as (
  select example_id, case when position is null then null
         else array_to_string(string_split(position, ' ')[1:4], ' ') end as position_key
  from labelled_positions
)
select l.example_id, l.position_key, m.total, m.result
from l left join ({MERGE_STATS_SQL}) m on m.position = l.position_key
"""

POSITION_KEY_SQL = """
select example_id, case when position is null then null
       else array_to_string(string_split(position, ' ')[1:4], ' ') end as position_key
from labelled_positions
"""

# The export: merged 2024-01 to 2024-08 with support above 10.
EXPORT_TRAINING_SET_SQL = """
select position, sum(total)::bigint as total,
       sum(round(result * total)::bigint)::double / sum(total)::double as result
from stats_batches where year = 2024 and month between 1 and 8
group by position having sum(total) > 10
"""

RESULT_SUMMARY_SQL = f"""
select count(result)::bigint as n, avg(result) as mean, stddev_samp(result) as stddev, min(result) as min,
       quantile_cont(result, 0.25) as q1, quantile_cont(result, 0.5) as median,
       quantile_cont(result, 0.75) as q3, max(result) as max
from ({EXPORT_TRAINING_SET_SQL})
"""

RESULT_HISTOGRAM_SQL = f"""
with d as ({EXPORT_TRAINING_SET_SQL}),
r as (
  select case when min(result) = max(result) then min(result) - 0.5 else min(result) end as lo,
         case when min(result) = max(result) then max(result) + 0.5 else max(result) end as hi
  from d
),
b as (select unnest(range(20)) as bin),
v as (
  select (select count(*) from range(1, 20) e(i) where r.lo + e.i * ((r.hi - r.lo) / 20) <= d.result) as bin
  from d, r
)
select b.bin::integer as bin, r.lo + b.bin * ((r.hi - r.lo) / 20) as lower,
       case when b.bin = 19 then r.hi else r.lo + (b.bin + 1) * ((r.hi - r.lo) / 20) end as upper,
       (select count(*) from v where v.bin = b.bin)::bigint as count
from b, r
"""

# The roster of one title as the name,0,0 rows of its file.
COLLECT_TITLED_PLAYERS_SQL = f"""
select username, 0 as zero_a, 0 as zero_b from ({TITLED_PLAYERS_SQL}) where title = 'GM' and username <> ''
"""

# Game objects in the archives of one month and title.
ARCHIVE_GAMES_SQL = f"""
with e as (select distinct fetch_id, entry_no, case when json_valid(game) then game end as game from archive_entries)
select e.fetch_id, e.entry_no, f.username,
  case when json_type(e.game, '$.uuid') = 'VARCHAR' then json_extract_string(e.game, '$.uuid') end as uuid,
  case when json_type(e.game, '$.pgn') = 'VARCHAR' then json_extract_string(e.game, '$.pgn') end as pgn,
  case when json_type(e.game, '$.rated') = 'BOOLEAN' then json_extract(e.game, '$.rated')::boolean end as rated
from e join archive_fetches f using (fetch_id)
where json_type(e.game) = 'OBJECT' and f.year = 2025 and f.month = 3 and f.status = 200
  and f.username in (select username from ({TITLED_PLAYERS_SQL}) where title = 'GM')
"""

COLLECT_MONTH_GAMES_SQL = f"select uuid, pgn from ({ARCHIVE_GAMES_SQL}) where rated and uuid is not null and pgn is not null"

# What is wrong with the body of a fetch: nothing, no JSON object, or no games in it.
_BODIES = """
select *, case when json_valid(body) then body end as parsed, case when body is null then null when not json_valid(body) then 'bad_json'
  when json_type(body) <> 'OBJECT' then 'bad_json'
  when coalesce(json_type(body, '$.games'), '') <> 'ARRAY' then 'no_games' end as fault
from archive_fetches
"""

# Landed records that cannot yield games, with the first reason that applies.
QUARANTINE_SQL = f"""
with e as (select distinct fetch_id, entry_no, game from archive_entries), checked as (
  select fetch_id, null::integer as entry_no, username, case when status <> 200 then 'http_status' else fault end as reason
  from ({_BODIES})
  union all
  select e.fetch_id, e.entry_no, f.username, case when e.game is null or not json_valid(e.game) then 'bad_json'
    when json_type(e.game) <> 'OBJECT' then 'bad_json'
    when coalesce(json_type(e.game, '$.uuid'), '') <> 'VARCHAR' then 'no_uuid'
    when coalesce(json_type(e.game, '$.pgn'), 'NULL') = 'NULL' then 'no_pgn' end
  from e join archive_fetches f using (fetch_id) where f.status = 200
)
select * from checked where reason is not null
"""

# Fetches of each month by how they went.
FETCH_HEALTH_SQL = f"""
with f as (
  select *, fetch_id in (select fetch_id from archive_entries) as has_games, count(*) over (partition by year, month, username) as tries
  from ({_BODIES})
)
select year, month, count(*)::bigint as fetches, count(*) filter (where status <> 200)::bigint as failed,
  count(*) filter (where status = 200 and fault is not null)::bigint as malformed,
  count(*) filter (where status = 200 and fault is null and not has_games
    and (body is null or json_array_length(parsed, '$.games') = 0))::bigint as empty,
  count(*) filter (where status = 200 and fault is null and has_games)::bigint as with_games,
  count(distinct username)::bigint as players, count(distinct username) filter (where tries > 1)::bigint as refetched
from f group by year, month
"""

# Games that only a later fetch of their player-month holds, or that ended after their month.
LATE_ARRIVALS_SQL = f"""
with r as (
  select g.*, json_extract(e.game, '$.end_time')::bigint as end_time
  from ({_RATED_WITH_FETCH}) g join (select distinct fetch_id, entry_no, game from archive_entries) e using (fetch_id, entry_no)
), first_fetch as (
  select username, year, month, fetch_id from archive_fetches where status = 200
  qualify row_number() over (partition by username, year, month order by fetched_at, fetch_id) = 1
)
select fetch_id, entry_no, 'after_month' as reason, uuid from r
where end_time >= epoch(make_date(year, month, 1) + interval 1 month)
union all
select fetch_id, entry_no, 'refetch_only', uuid from r
where (username, year, month, uuid) not in (select (r2.username, r2.year, r2.month, r2.uuid) from r r2 join first_fetch using (username, year, month, fetch_id))
"""

WRITE_STATS_SQL = "select batch_id, year, month, position, total, result from stats_batches"

READ_STATS_SQL = f"{WRITE_STATS_SQL} where year = 2024 and month between 1 and 8"

MERGE_MONTHLY_STATS_SQL = MERGE_STATS_SQL.replace("group by", "where year = 2024 and month between 1 and 8 group by")

EXPECTED_BY_JOB: dict[str, str] = {
    "rated_games": RATED_GAMES_SQL,
    "game_outcome": GAME_OUTCOME_SQL,
    "titled_players": TITLED_PLAYERS_SQL,
    "roster_title_changes": ROSTER_TITLE_CHANGES_SQL,
    "duplicate_games": DUPLICATE_GAMES_SQL,
    "player_game_counts": PLAYER_GAME_COUNTS_SQL,
    "outcome_by_month": OUTCOME_BY_MONTH_SQL,
    "merge_stats": MERGE_STATS_SQL,
    "min_support": MIN_SUPPORT_SQL,
    "preview": PREVIEW_SQL,
    "top_positions": TOP_POSITIONS_SQL,
    "support_curve": SUPPORT_CURVE_SQL,
    "position_monthly_history": POSITION_MONTHLY_HISTORY_SQL,
    "new_positions_by_month": NEW_POSITIONS_BY_MONTH_SQL,
    "probe_positions": PROBE_POSITIONS_SQL,
    "position_key": POSITION_KEY_SQL,
    "export_training_set": EXPORT_TRAINING_SET_SQL,
    "result_summary": RESULT_SUMMARY_SQL,
    "result_histogram": RESULT_HISTOGRAM_SQL,
    "collect_titled_players": COLLECT_TITLED_PLAYERS_SQL,
    "archive_games": ARCHIVE_GAMES_SQL,
    "collect_month_games": COLLECT_MONTH_GAMES_SQL,
    "quarantine_bad_archives": QUARANTINE_SQL,
    "fetch_health": FETCH_HEALTH_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "write_stats": WRITE_STATS_SQL,
    "read_stats": READ_STATS_SQL,
    "merge_monthly_stats": MERGE_MONTHLY_STATS_SQL,
}
