-- The chapter table unchanged (its ranges are disjoint and well formed).
SELECT chapter, range_start, range_end, description FROM cid10_chapters
