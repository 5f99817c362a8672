-- uses: hs_bridge, industries
SELECT hs_bridge.* EXCLUDE (position), industry_name, istans_code
FROM hs_bridge JOIN industry_hs ON hsc = hs6 JOIN industries ON starts_with(isc5, istans_code)
