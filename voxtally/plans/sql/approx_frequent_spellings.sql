SELECT comp_inte_with AS spelling, count(*) AS estimated_count
FROM named
GROUP BY comp_inte_with
HAVING count(*) * 1000 >= (SELECT count(*) FROM named)
