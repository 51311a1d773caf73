-- Gateway items with struct fields as parent_child columns; lists stay whole.
SELECT gateway_id, facility_id, health_check_ms,
       network.rssi AS network_rssi, network.technology AS network_technology, network.operator AS network_operator,
       hardware.model AS hardware_model, hardware.firmware AS hardware_firmware, hardware.serial AS hardware_serial,
       tags
FROM gateways
