WITH RECURSIVE links AS (
    SELECT person.id, boss.id AS manager_id
    FROM employee_details AS person
    LEFT JOIN employee_details AS boss ON boss.id = person.managers[1].empl_ref.account_id
), reached(id, above) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, manager_id FROM reached JOIN links ON links.id = above WHERE manager_id IS NOT NULL
), walks AS (
    SELECT reached.id, max(above) FILTER (manager_id IS NULL) AS top_id, count(*) - 1 AS steps
    FROM reached JOIN links ON links.id = above GROUP BY ALL
)
SELECT id, top_id IS NULL AS in_loop, top_id, if(in_loop, NULL, steps)::INT AS depth,
       if(in_loop, NULL, below) AS people_below
FROM walks JOIN (SELECT above AS id, count(*) - 1 AS below FROM reached GROUP BY above) USING (id)
