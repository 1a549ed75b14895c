WITH entries AS (
    SELECT user_id, min(ts) AS entry FROM plays
    WHERE level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
),
views AS (
    SELECT *, (SELECT min(ts) FROM log_events AS e
               WHERE e.user_id = u.user_id AND page = 'Upgrade' AND ts >= entry) AS viewing
    FROM entries AS u
),
submissions AS (
    SELECT *, (SELECT min(ts) FROM log_events AS e
               WHERE e.user_id = u.user_id AND page = 'Submit Upgrade' AND ts >= viewing) AS sending
    FROM views AS u
),
payments AS (
    SELECT *, (SELECT min(ts) FROM plays AS e
               WHERE e.user_id = u.user_id AND level = 'paid' AND ts >= sending) AS paying
    FROM submissions AS u
)
SELECT date_trunc('week', epoch_ms(entry))::DATE AS entry_week, count(*) AS entered,
       count(viewing) AS viewed, count(sending) AS submitted, count(paying) AS played_paid,
       avg(sending - entry) / 3600000 AS mean_hours_to_submit
FROM payments
GROUP BY entry_week
