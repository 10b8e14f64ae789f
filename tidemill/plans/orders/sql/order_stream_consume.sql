-- uses: order_stream_publish
SELECT
    strftime(ingestion_time::TIMESTAMP, 'year=%Y/month=%m/day=%d') AS folder_path,
    count(*) AS message_count,
    count(DISTINCT message) AS distinct_messages,
    sum(strlen(message))::BIGINT AS message_bytes
FROM order_stream_publish
GROUP BY ALL
