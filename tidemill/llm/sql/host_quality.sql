-- Each document's measures and failed rules, and the verdict on its source under a beta prior.
WITH worded AS (
    SELECT
        doc_id,
        source AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 1)) AS start,
        unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS three_words
    FROM worded
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1), range(3) AS steps(step)
    GROUP BY ALL
),
tested AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        list_where(
            ['too_short', 'repeated_words', 'symbols', 'repeated_lines', 'word_length'],
            [
                n_words < 50,
                100 * n_repeat_words > 50 * n_words,
                100 * n_symbols > 10 * n_words,
                100 * n_dup_lines > 30 * len(lines),
                word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            ]
        ) AS failed_rules,
        host
    FROM worded
    LEFT JOIN repeats USING (doc_id)
),
counts AS (
    SELECT host, count(*) AS n_docs, count_if(len(failed_rules) > 0) AS n_failed
    FROM tested
    WHERE host IS NOT NULL
    GROUP BY ALL
),
prior AS (
    SELECT
        avg(n_failed / n_docs) AS mean,
        avg(1 / n_docs) AS chance,
        (var_samp(n_failed / n_docs) / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0)
            AS correlation,
        if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM counts
),
hosts AS (
    SELECT host, (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate
    FROM counts, prior
)
SELECT
    tested.* EXCLUDE (failed_rules, host),
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    failed_rules,
    host,
    host_failure_rate,
    coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM tested
LEFT JOIN hosts USING (host)
