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
),
cohort AS (
    SELECT c.*, CASE WHEN r.user_id IS NULL THEN 1 ELSE 0 END AS churn
    FROM (SELECT * FROM users WHERE days_since_last_visit <= 14) c
    LEFT JOIN (SELECT DISTINCT user_id FROM shop_events WHERE source_file IN ('2024-Nov.csv')) r ON c.user_id = r.user_id
),
t AS (SELECT * FROM valid WHERE source_file IN ('2024-Nov.csv')),
tusers_end AS (SELECT max(event_time) AS e FROM t),
tusers_sessions AS (
    SELECT user_session, min_by(user_id, (event_time, user_id)) AS owner,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60e6 AS minutes
    FROM t WHERE user_session IS NOT NULL GROUP BY user_session
),
tusers_owned AS (SELECT owner AS user_id, avg(minutes) AS avg_session_time FROM tusers_sessions GROUP BY owner),
tusers_agg AS (
    SELECT user_id,
           count(*) FILTER (WHERE event_type IS DISTINCT FROM 'purchase') AS clicks,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           count(DISTINCT CAST(event_time AS DATE)) AS active_days,
           max(event_time) AS last_t, min(event_time) AS first_t,
           coalesce(avg(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS avg_order_value,
           coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_spend,
           nullif(count(DISTINCT category_code), 0) AS n_unique_categories,
           nullif(count(DISTINCT brand), 0) AS n_unique_brands
    FROM t GROUP BY user_id
),
tusers AS (
    SELECT a.user_id, a.clicks, a.purchases,
           coalesce(o.avg_session_time, 0.0) AS avg_session_time,
           a.active_days,
           CASE WHEN epoch_us(e.e) = epoch_us(a.last_t) THEN 31.0
                ELSE (epoch_us(e.e) - epoch_us(a.last_t)) / 86400e6 END AS days_since_last_visit,
           (epoch_us(e.e) - epoch_us(a.first_t)) / 86400e6 AS account_age_days,
           a.avg_order_value, a.total_spend, a.n_unique_categories, a.n_unique_brands
    FROM tusers_agg a LEFT JOIN tusers_owned o ON a.user_id = o.user_id CROSS JOIN tusers_end e
),
tcohort AS (
    SELECT c.*, CASE WHEN r.user_id IS NULL THEN 1 ELSE 0 END AS churn
    FROM (SELECT * FROM tusers WHERE days_since_last_visit <= 14) c
    LEFT JOIN (SELECT DISTINCT user_id FROM shop_events WHERE source_file IN ('2024-Dec.csv')) r ON c.user_id = r.user_id
),
train_d AS (
    SELECT *,
           CASE WHEN purchases > 0 THEN 1 ELSE 0 END AS is_buyer,
           CASE WHEN avg_order_value > 50 THEN 1 ELSE 0 END AS high_value_user,
           purchases / (clicks + 1 + 1e-9) AS conversion_rate,
           CAST(clicks * avg_session_time AS DOUBLE) AS engagement,
           clicks / (avg_session_time + 1 + 1e-9) AS clicks_per_time,
           avg_order_value / (avg_session_time + 1 + 1e-9) AS order_value_per_time,
           total_spend / (active_days + 1 + 1e-9) AS spend_per_day,
           purchases / (active_days + 1 + 1e-9) AS purchases_per_day,
           CASE WHEN days_since_last_visit > -1 AND days_since_last_visit <= 7 THEN 1 ELSE 0 END AS days_bin_recent,
           CASE WHEN days_since_last_visit > 7 AND days_since_last_visit <= 30 THEN 1 ELSE 0 END AS days_bin_medium,
           CASE WHEN days_since_last_visit > 30 AND days_since_last_visit <= 999999 THEN 1 ELSE 0 END AS days_bin_long
    FROM cohort
),
test_d AS (
    SELECT *,
           CASE WHEN purchases > 0 THEN 1 ELSE 0 END AS is_buyer,
           CASE WHEN avg_order_value > 50 THEN 1 ELSE 0 END AS high_value_user,
           purchases / (clicks + 1 + 1e-9) AS conversion_rate,
           CAST(clicks * avg_session_time AS DOUBLE) AS engagement,
           clicks / (avg_session_time + 1 + 1e-9) AS clicks_per_time,
           avg_order_value / (avg_session_time + 1 + 1e-9) AS order_value_per_time,
           total_spend / (active_days + 1 + 1e-9) AS spend_per_day,
           purchases / (active_days + 1 + 1e-9) AS purchases_per_day,
           CASE WHEN days_since_last_visit > -1 AND days_since_last_visit <= 7 THEN 1 ELSE 0 END AS days_bin_recent,
           CASE WHEN days_since_last_visit > 7 AND days_since_last_visit <= 30 THEN 1 ELSE 0 END AS days_bin_medium,
           CASE WHEN days_since_last_visit > 30 AND days_since_last_visit <= 999999 THEN 1 ELSE 0 END AS days_bin_long
    FROM tcohort
),
caps AS (
    SELECT quantile_cont(CAST(clicks AS DOUBLE), 0.99) AS clicks,
           quantile_cont(CAST(avg_session_time AS DOUBLE), 0.99) AS avg_session_time,
           quantile_cont(CAST(avg_order_value AS DOUBLE), 0.99) AS avg_order_value,
           quantile_cont(CAST(total_spend AS DOUBLE), 0.99) AS total_spend,
           quantile_cont(CAST(days_since_last_visit AS DOUBLE), 0.99) AS days_since_last_visit,
           quantile_cont(CAST(account_age_days AS DOUBLE), 0.99) AS account_age_days,
           quantile_cont(CAST(n_unique_categories AS DOUBLE), 0.99) AS n_unique_categories,
           quantile_cont(CAST(n_unique_brands AS DOUBLE), 0.99) AS n_unique_brands,
           quantile_cont(CAST(engagement AS DOUBLE), 0.99) AS engagement,
           quantile_cont(CAST(spend_per_day AS DOUBLE), 0.99) AS spend_per_day
    FROM train_d
)
SELECT d.user_id,
       CASE WHEN CAST(d.clicks AS DOUBLE) > k.clicks THEN k.clicks ELSE CAST(d.clicks AS DOUBLE) END AS clicks,
       CASE WHEN CAST(d.avg_session_time AS DOUBLE) > k.avg_session_time THEN k.avg_session_time ELSE CAST(d.avg_session_time AS DOUBLE) END AS avg_session_time,
       CASE WHEN CAST(d.avg_order_value AS DOUBLE) > k.avg_order_value THEN k.avg_order_value ELSE CAST(d.avg_order_value AS DOUBLE) END AS avg_order_value,
       CASE WHEN CAST(d.total_spend AS DOUBLE) > k.total_spend THEN k.total_spend ELSE CAST(d.total_spend AS DOUBLE) END AS total_spend,
       CASE WHEN CAST(d.days_since_last_visit AS DOUBLE) > k.days_since_last_visit THEN k.days_since_last_visit ELSE CAST(d.days_since_last_visit AS DOUBLE) END AS days_since_last_visit,
       CASE WHEN CAST(d.account_age_days AS DOUBLE) > k.account_age_days THEN k.account_age_days ELSE CAST(d.account_age_days AS DOUBLE) END AS account_age_days,
       CASE WHEN CAST(d.n_unique_categories AS DOUBLE) > k.n_unique_categories THEN k.n_unique_categories ELSE CAST(d.n_unique_categories AS DOUBLE) END AS n_unique_categories,
       CASE WHEN CAST(d.n_unique_brands AS DOUBLE) > k.n_unique_brands THEN k.n_unique_brands ELSE CAST(d.n_unique_brands AS DOUBLE) END AS n_unique_brands,
       CASE WHEN CAST(d.engagement AS DOUBLE) > k.engagement THEN k.engagement ELSE CAST(d.engagement AS DOUBLE) END AS engagement,
       CASE WHEN CAST(d.spend_per_day AS DOUBLE) > k.spend_per_day THEN k.spend_per_day ELSE CAST(d.spend_per_day AS DOUBLE) END AS spend_per_day
FROM test_d d CROSS JOIN caps k
