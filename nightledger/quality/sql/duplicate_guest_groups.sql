WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT guest_id, 'email' AS kind,
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
        FROM guests
        UNION ALL
        SELECT guest_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM guests
    )
    WHERE contact != ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10
), links AS MATERIALIZED (
    SELECT one.guest_id AS here, other.guest_id AS there
    FROM contacts one JOIN contacts other USING (kind, contact)
), reach(guest_id, here) AS (
    SELECT guest_id, guest_id FROM guests
    UNION
    SELECT guest_id, there FROM reach JOIN links USING (here)
)
SELECT guest_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
