"""DuckDB reference queries for the plans in ``llm.plans`` that can be expressed in SQL. Not designed to scale."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_STARTS = "range(1, len(words) - width + 2)"
_PASSAGES = f"list_transform({_STARTS}, lambda place: array_to_string(words[place:place + width - 1], ' '))"

CONTAMINATED_WORDS = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
patterns AS (
    SELECT DISTINCT item_id, width, unnest({_PASSAGES}) AS passage
    FROM items WHERE width > 0),
windows AS (
    SELECT doc, unnest({_STARTS}) AS start, unnest({_PASSAGES}) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width FROM docs)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT doc, item_id, unnest(range(start, start + width)) AS word FROM windows JOIN patterns USING (passage))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit NOTNULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)"""

MAXIMAL_CHATS = """
WITH turns AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
        row_number() OVER in_order AS position, list([role, text]) OVER in_order AS history,
        count(*) OVER (PARTITION BY conv_id) AS turn_count
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations)
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, sha256(sha256(role) || sha256(text)))),
maximal AS (
    SELECT min(conv_id) AS kept_id, count(*) AS n_copies
    FROM (FROM turns WHERE position = turn_count) ANTI JOIN (FROM turns WHERE position < turn_count) USING (history)
    GROUP BY history),
placed AS (
    SELECT *, (position - 1) // 512 AS part,
        sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY position) AS ends_at
    FROM turns JOIN maximal ON conv_id IS NOT DISTINCT FROM kept_id)
SELECT conv_id, part, count(*) AS n_turns, n_copies, string_agg(rendered, '' ORDER BY position) AS text,
    coalesce(string_agg((ends_at - length(text) - length('<|im_end|>') - 1) || ':' || ends_at, ',' ORDER BY position)
        FILTER (role = 'assistant'), '') AS trained_spans
FROM placed GROUP BY conv_id, part, n_copies"""
