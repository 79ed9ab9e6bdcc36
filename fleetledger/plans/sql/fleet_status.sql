-- Fleet in service overall, per branch and per class category.
WITH v AS (
    SELECT CAST(v.brnc_code AS VARCHAR) AS branch, g.vhgr_category_level1 AS category,
           coalesce(v.vhcl_on_rent_flg = 1, false) AS on_rent, coalesce(v.vhcl_ready_to_rent_flg = 1, false) AS ready
    FROM vehicles v LEFT JOIN vehicle_groups g ON g.vhgr_crs = v.vhcl_group
    WHERE v.vhcl_grounded_date IS NULL
), a AS (
    SELECT branch, category, grouping(branch) AS gb, grouping(category) AS gc, count(*) AS total,
           count_if(on_rent) AS on_rent, count_if(ready AND NOT on_rent) AS ready_v1, count_if(ready) AS ready_v2
    FROM v GROUP BY GROUPING SETS ((), (branch), (category))
)
SELECT CASE WHEN gb = 1 AND gc = 1 THEN 'ALL' WHEN gb = 0 THEN 'BRANCH' ELSE 'CATEGORY' END AS level,
       CASE WHEN gb = 0 THEN branch WHEN gc = 0 THEN category END AS group_value,
       total, on_rent, ready_v1, ready_v2, total - on_rent - ready_v1 AS other,
       round(100.0 * on_rent / total, 1) AS utilization_pct
FROM a
