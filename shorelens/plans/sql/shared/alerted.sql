-- Each alert message once.
SELECT DISTINCT *, photo_message.photo.contents AS contents FROM alert_records
