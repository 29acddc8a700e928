SELECT regi AS state, count(*) AS response_count FROM named WHERE regi IS NOT NULL GROUP BY regi
