SELECT platform, report, report_date, month, campaign_id, region_code, area, age_band, sex, cost,
    impressions, clicks, conversions
FROM ads
