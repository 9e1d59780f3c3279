-- Each registered EVSE's greatest finite power.
SELECT evse_id, max(power_kw) FILTER (isfinite(power_kw)) AS power_kw
FROM evse_register
GROUP BY ALL
