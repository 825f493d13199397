SELECT frame_id, height, width, list_transform(pixels, lambda value: (value - 117)::FLOAT) AS normalized
FROM pixel_frames
WHERE height > 0 AND width > 0 AND len(pixels) = 3::HUGEINT * height * width AND list_count(pixels) = len(pixels)
