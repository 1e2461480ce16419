-- uses: calls
WITH RECURSIVE links AS (
    SELECT a.call_ref, a.agent_num, b.call_ref AS other
    FROM (SELECT *, unnest(range(duration_sec::BIGINT - 2, duration_sec::BIGINT + 3)) AS near FROM calls) a
    JOIN calls b ON b.agent_num = a.agent_num AND b.duration_sec = a.near AND b.call_ref <> a.call_ref
    WHERE abs(epoch_us(a.start_ts) - epoch_us(b.start_ts)) <= 5000000
),
reachable AS (
    SELECT call_ref, agent_num, call_ref AS other FROM links
    UNION
    SELECT r.call_ref, r.agent_num, l.other FROM reachable r JOIN links l ON l.call_ref = r.other
)
SELECT call_ref, agent_num, min(other) AS group_ref, count(*) AS group_size FROM reachable GROUP BY ALL
