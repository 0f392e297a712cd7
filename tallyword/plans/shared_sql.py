"""DuckDB CTEs and expressions shared by the queries' SQL statements."""

TOKENIZE_TEXT_SQL = r"""regexp_extract_all(
        regexp_replace(coalesce(text, ''), '[^a-zA-Z0-9\t-\r ]', '', 'g'), '[a-zA-Z0-9]+')"""

WITH_COMMENTS = f"""
WITH complete AS (
    SELECT DISTINCT id, text, date, subreddit, score, language_score, token_count
    FROM scored_comments
    WHERE id IS NOT NULL AND date IS NOT NULL AND subreddit IS NOT NULL AND score IS NOT NULL
        AND isfinite(language_score) AND token_count IS NOT NULL
), comments AS (
    SELECT *,
        if(('0x' || left(md5('435:' || id), 8))::BIGINT % 10000 < 8000, 'train', 'test') AS split,
        (('0x' || left(md5('fold:435:' || id), 8))::BIGINT % 5)::INT AS fold,
        {TOKENIZE_TEXT_SQL} AS words,
        regexp_replace(coalesce(text, 'null'), '[^a-zA-Z0-9]', '', 'g') AS whole_text
    FROM complete
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

WITH_TERMS = f"""{WITH_COMMENTS}, uses AS (
    SELECT id, date, subreddit, score, split, fold, len(words) AS doc_length, unnest(words) AS token
    FROM comments
), terms AS (
    SELECT *, count(*) AS term_count, count(*) / doc_length AS tf
    FROM uses
    GROUP BY id, date, subreddit, score, split, fold, doc_length, token
), vocabulary AS (
    SELECT token, count(*) AS occurrences, count(DISTINCT id) AS doc_freq, avg(score) AS mean_score,
        ln((SELECT count(*) FROM comments) / count(DISTINCT id)) AS idf,
        ln((SELECT count(*) FROM comments) / count(*)) AS idf_by_occurrence
    FROM uses
    GROUP BY token
)"""

LEXICON_CTE = f"""lexicon AS (
    SELECT token, count(*) AS occurrences, sum(score)::BIGINT AS score_total,
        sum(score)::BIGINT / count(*) AS mean_score, count(DISTINCT row_id) AS doc_freq
    FROM (
        SELECT row_id, score, unnest({TOKENIZE_TEXT_SQL}) AS token
        FROM (SELECT *, row_number() OVER () AS row_id FROM lexicon_corpus WHERE score IS NOT NULL)
    )
    GROUP BY token
)"""

DELIVERIES_CTE = r"""spelled AS (
    SELECT DISTINCT *, regexp_extract(
        date, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d:\d\d))?)?$',
        ['day', 'clock', 'sign', 'shift']) AS part
    FROM comment_feed
), deliveries AS (
    SELECT * EXCLUDE (part, clock, shift),
        CASE WHEN part.day >= '0001' AND clock < '24' AND clock[4] < '6' AND clock[7] < '6'
            AND shift <= '18:00' AND shift[4] < '6'
        THEN try_cast(part.day || ' ' || clock AS TIMESTAMP) - to_minutes(
            if(part.sign = '-', -1, 1) * (60 * shift[1:2]::INT + shift[4:5]::INT))
        END AS posted_at
    FROM (
        SELECT *, coalesce(nullif(part.clock, ''), '00:00:00') AS clock,
            coalesce(nullif(part.shift, ''), '00:00') AS shift
        FROM spelled
    )
)"""

CALENDAR_DOUBLE_COLUMNS = """year(date)::DOUBLE AS year, month(date)::DOUBLE AS month,
    day(date)::DOUBLE AS day, hour(date)::DOUBLE AS hour"""

# Requires each comment to be joined to its sums of tf * idf and tf * idf * mean_score.
FEATURE_COLUMNS = f"""{CALENDAR_DOUBLE_COLUMNS},
    coalesce(tfidf_total, 0) AS tfidf_sum,
    coalesce(score_total / nullif(token_count, 0), 0) AS score_feature,
    language_score, token_count::DOUBLE AS token_count"""
