"""Column names and types shared by every table of the pipeline."""

from __future__ import annotations

PHASES = ("a", "b", "c")

VOLTAGES = tuple(f"line_to_neutral_voltage_phase_{p}" for p in PHASES)
CURRENTS = tuple(f"line_current_overall_phase_{p}" for p in PHASES)
ACTIVE_POWERS = tuple(f"active_power_overall_phase_{p}" for p in PHASES)
REACTIVE_POWERS = tuple(f"reactive_power_overall_phase_{p}" for p in PHASES)
POWER_FACTORS = tuple(f"power_factor_overall_phase_{p}" for p in PHASES)

# The fifteen per-phase values that are made absolute before any metric.
PHASE_VALUES = VOLTAGES + CURRENTS + ACTIVE_POWERS + REACTIVE_POWERS + POWER_FACTORS
# Values read as safe doubles without taking the absolute value.
SIGNED_VALUES = ("line_current_overall_neutral", "apparent_power_overall_total", "frequency")

# The 35 measured columns, in lake and serving table order.
MEASURES = (
    *VOLTAGES,
    *CURRENTS,
    "line_current_overall_neutral",
    *ACTIVE_POWERS,
    "active_power_overall_total",
    *REACTIVE_POWERS,
    "reactive_power_overall_total",
    *POWER_FACTORS,
    "power_factor_overall",
    "apparent_power_overall_total",
    "import_active_energy_overall_total",
    "analog_input_channel_1",
    "analog_input_channel_2",
    "voltage_unbalance_factor",
    "current_unbalance_factor",
    "frequency",
    "total_harmonic_distortion_current_phase_a",
    "total_harmonic_distortion_current_phase_b",
    "total_harmonic_distortion_current_phase_c",
    "harmonic_3rd_phase_a",
    "harmonic_3rd_phase_b",
    "harmonic_3rd_phase_c",
    "harmonic_5th_phase_a",
    "harmonic_5th_phase_b",
    "harmonic_5th_phase_c",
)

IDENTITY = ("gateway_name", "gateway_model", "device_name", "device_serial")

# Values computed by the serving load from the phase measures.
DERIVED = (
    "load",
    "energy",
    "reactive_power_overall",
    "distributed_electricity",
    "transformer_capacity",
    "transformer_load_percentage",
)

LAKE_COLUMNS = (
    "timestamp_extracted", "date_extracted", "date", "timestamp", "gateway_serial",
    *IDENTITY, *MEASURES,
)

LAKE_TYPES = {
    "timestamp_extracted": "string",
    "date_extracted": "string",
    "date": "date",
    "timestamp": "timestamp",
    "gateway_serial": "string",
    **{c: "string" for c in IDENTITY},
    **{c: "double" for c in MEASURES},
}

SERVING_COLUMNS = (
    "id", "timestamp", "gateway_serial", "date", "month", "year", "company_id",
    *IDENTITY, "device_online", *MEASURES, *DERIVED,
)

SERVING_TYPES = {
    "id": "bigint",
    "timestamp": "timestamp_ntz",
    "gateway_serial": "string",
    "date": "date",
    "month": "int",
    "year": "int",
    "company_id": "string",
    **{c: "string" for c in IDENTITY},
    "device_online": "boolean",
    **{c: "double" for c in MEASURES},
    **{c: "double" for c in DERIVED},
}

SERVING_KEY = ("gateway_serial", "timestamp")

# Column list of the replay writer: identity, the voltages and the measures
# the replay copies, then the two columns only the CSV loader fills.
REPLAY_COLUMNS = (
    "date", "timestamp", "gateway_name", "gateway_model", "gateway_serial",
    "device_name", "device_serial", *VOLTAGES,
    "active_power_overall_total", "import_active_energy_overall_total",
    "analog_input_channel_1", "analog_input_channel_2",
    *POWER_FACTORS, *ACTIVE_POWERS, "company_id", "device_online",
)

# Logger CSV time column names, in priority order.
TIME_HEADERS = (
    "Time", "time", "TIMESTAMP", "Timestamp", "timestamp",
    "DATE", "Date", "date", "DATETIME", "Datetime", "datetime",
)

# Logger CSV vendor headers and the serving columns they load into, in the
# order the loggers write them.
CSV_HEADER_MAP = {
    "V1": "line_to_neutral_voltage_phase_a",
    "V2": "line_to_neutral_voltage_phase_b",
    "V3": "line_to_neutral_voltage_phase_c",
    "I1": "line_current_overall_phase_a",
    "I2": "line_current_overall_phase_b",
    "I3": "line_current_overall_phase_c",
    "AI1": "analog_input_channel_1",
    "AI2": "analog_input_channel_2",
    "Iavg_A": "line_current_overall_neutral",
    "Psum_kW": "active_power_overall_total",
    "EP_IMP_kWh": "import_active_energy_overall_total",
    "PF1": "power_factor_overall_phase_a",
    "PF2": "power_factor_overall_phase_b",
    "PF3": "power_factor_overall_phase_c",
    "P1": "active_power_overall_phase_a",
    "P2": "active_power_overall_phase_b",
    "P3": "active_power_overall_phase_c",
    "Unbl_U": "voltage_unbalance_factor",
    "Unbl_I": "current_unbalance_factor",
    "Freq_Hz": "frequency",
    "PF": "power_factor_overall",
    "Qsum_kvar": "reactive_power_overall_total",
    "Q1": "reactive_power_overall_phase_a",
    "Q2": "reactive_power_overall_phase_b",
    "Q3": "reactive_power_overall_phase_c",
    "Ssum_kVA": "apparent_power_overall_total",
    "THD_Ia": "total_harmonic_distortion_current_phase_a",
    "THD_Ib": "total_harmonic_distortion_current_phase_b",
    "THD_Ic": "total_harmonic_distortion_current_phase_c",
    "Har3_Va": "harmonic_3rd_phase_a",
    "Har3_Vb": "harmonic_3rd_phase_b",
    "Har3_Vc": "harmonic_3rd_phase_c",
    "Har5_Va": "harmonic_5th_phase_a",
    "Har5_Vb": "harmonic_5th_phase_b",
    "Har5_Vc": "harmonic_5th_phase_c",
}

CSV_MEASURES = tuple(CSV_HEADER_MAP.values())

LOCAL_ZONE = "Africa/Lagos"
LOGGER_ZONE = "America/New_York"
