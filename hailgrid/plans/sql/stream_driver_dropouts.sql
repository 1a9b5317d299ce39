-- uses: decoded
WITH heard AS (
    SELECT DISTINCT message_id, sender_id, publish_time, is_event, event_time, on_shift, kind,
           vehicle_model, cell_id
    FROM decoded
    WHERE stream = 'driver' AND sender_id IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(publish_time) - epoch_us(lag(publish_time) OVER in_order) AS gap
    FROM heard
    WINDOW in_order AS (PARTITION BY sender_id ORDER BY publish_time, message_id)
), contacts AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER in_order AS contact
    FROM gaps
    WINDOW in_order AS (PARTITION BY sender_id ORDER BY publish_time, message_id)
)
SELECT sender_id, max(publish_time) OVER (PARTITION BY sender_id, contact) AS last_heard,
       if(kind IS NULL, 'busy', 'free') AS state, vehicle_model, cell_id
FROM contacts
QUALIFY row_number() OVER (PARTITION BY sender_id, contact
                           ORDER BY is_event DESC, event_time DESC, message_id DESC) = 1
    AND is_event AND on_shift
    AND (contact < max(contact) OVER (PARTITION BY sender_id) OR last_heard + INTERVAL 600 SECOND < (
        SELECT date_trunc('second', max(publish_time)) FROM decoded WHERE stream = 'driver'))
