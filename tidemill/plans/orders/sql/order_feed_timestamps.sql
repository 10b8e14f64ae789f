-- uses: well_formed_orders
-- A text has a layout if writing its time out in that layout gives the same text again.
SELECT line_id, order_date, layout, if(layout <> 'unknown', parsed, NULL) AS order_time
FROM (
    SELECT
        line_id,
        order_date,
        TRY_CAST(regexp_extract(order_date, '^\d{1,10}$') AS BIGINT) AS seconds,
        coalesce(
            make_timestamp(seconds * 1000000),
            try_strptime(upper(order_date), [
                '%Y-%m-%dT%H:%M:%S',
                '%m/%d/%Y %I:%M %p',
                '%d-%m-%Y %H:%M',
                '%B %d %Y, %H:%M:%S',
                '%Y-%m-%d'
            ])
        ) AS parsed,
        if(seconds IS NOT NULL, 'epoch', CASE upper(order_date)
            WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%S') THEN 'iso'
            WHEN strftime(parsed, '%m/%d/%Y %I:%M %p') THEN 'us'
            WHEN strftime(parsed, '%d-%m-%Y %H:%M') THEN 'eu'
            WHEN upper(strftime(parsed, '%B %d %Y, %H:%M:%S')) THEN 'words'
            WHEN strftime(parsed, '%Y-%m-%d') THEN 'date'
            ELSE 'unknown'
        END) AS layout
    FROM well_formed_orders
)
