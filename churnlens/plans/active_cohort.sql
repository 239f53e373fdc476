WITH valid AS (
    SELECT event_time AS event_text,
           CAST(try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
           event_type, product_id, category_id, category_code, brand,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           user_id, user_session, source_file
    FROM shop_events
    WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?')
      AND try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
h AS (SELECT * FROM valid WHERE source_file IN ('2024-Jul.csv', '2024-Aug.csv', '2024-Sep.csv', '2024-Oct.csv')),
users_end AS (SELECT max(event_time) AS e FROM h),
users_sessions AS (
    SELECT user_session, min_by(user_id, (event_time, user_id)) AS owner,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60e6 AS minutes
    FROM h WHERE user_session IS NOT NULL GROUP BY user_session
),
users_owned AS (SELECT owner AS user_id, avg(minutes) AS avg_session_time FROM users_sessions GROUP BY owner),
users_agg AS (
    SELECT user_id,
           count(*) FILTER (WHERE event_type IS DISTINCT FROM 'purchase') AS clicks,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           count(DISTINCT CAST(event_time AS DATE)) AS active_days,
           max(event_time) AS last_t, min(event_time) AS first_t,
           coalesce(avg(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS avg_order_value,
           coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_spend,
           nullif(count(DISTINCT category_code), 0) AS n_unique_categories,
           nullif(count(DISTINCT brand), 0) AS n_unique_brands
    FROM h GROUP BY user_id
),
users AS (
    SELECT a.user_id, a.clicks, a.purchases,
           coalesce(o.avg_session_time, 0.0) AS avg_session_time,
           a.active_days,
           CASE WHEN epoch_us(e.e) = epoch_us(a.last_t) THEN 31.0
                ELSE (epoch_us(e.e) - epoch_us(a.last_t)) / 86400e6 END AS days_since_last_visit,
           (epoch_us(e.e) - epoch_us(a.first_t)) / 86400e6 AS account_age_days,
           a.avg_order_value, a.total_spend, a.n_unique_categories, a.n_unique_brands
    FROM users_agg a LEFT JOIN users_owned o ON a.user_id = o.user_id CROSS JOIN users_end e
)
SELECT * FROM users WHERE days_since_last_visit <= 14
