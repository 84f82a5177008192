-- The required keys that each incomplete profile payload lacks.
-- uses: profile_cells
SELECT payload_id, platform, attribute, reason FROM profile_cells WHERE reason IS NOT NULL
