-- Every product class with its reportable flag, division and label.
WITH d AS (
  SELECT c.*,
         CASE WHEN c.class_code IN ('TS', 'TSFG') THEN 'TS'
              WHEN c.class_code IN ('BH', 'BHFG') THEN 'BH'
              WHEN c.class_code IN ('CH', 'CHFG') THEN 'CH'
              WHEN c.class_code = 'KB' THEN 'KB'
              WHEN c.class_code = 'RE' THEN 'RE'
              WHEN c.class_code IN ('NB', 'NBFG') THEN 'NB'
              WHEN c.class_code = 'FB' THEN 'FB'
              ELSE 'Other' END AS division_name
  FROM item_class c
)
SELECT class_id, class_code, class_name,
       class_code IS NOT NULL AND NOT starts_with(upper(class_code), 'C-')
         AND NOT starts_with(upper(class_code), 'X-') AS reportable,
       division_name,
       CASE WHEN starts_with(class_code, 'C-') OR starts_with(class_code, 'X-') THEN class_name
            ELSE CASE division_name WHEN 'TS' THEN 'Temperature Sensors'
                                    WHEN 'BH' THEN 'Band Heaters'
                                    WHEN 'CH' THEN 'Cartridge Heaters'
                                    WHEN 'KB' THEN 'Knuckle Band'
                                    WHEN 'RE' THEN 'Resale'
                                    WHEN 'NB' THEN 'Nozzle Band'
                                    WHEN 'FB' THEN 'SOTAMB'
                                    ELSE 'Other' END END AS division_label
FROM d
