-- The URLs whose newest HEAD probe answered.
SELECT url FROM newest_captures WHERE method = 'HEAD' AND params IS NULL AND status = 200
