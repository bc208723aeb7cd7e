"""Naive reference implementations of results that SQL cannot express, using per-series dense fits and line-by-line parsing."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import cache

import numpy as np
import pandas as pd

from morrowatt.plans import ingestion_sql
from morrowatt.plans.inputs_sql import CLEANED_INPUTS
from morrowatt.plans.preparation_sql import ENCODED_FEATURES
from tests.sample import PASSWORD
from tests.support import sql

HOUR = pd.Timedelta(hours=1)


def query_cleaned_inputs(data_dir: str, statement: str) -> pd.DataFrame:
    return sql(
        data_dir, f"WITH {CLEANED_INPUTS}, {ingestion_sql.REGIONAL_FILES} {statement}"
    )


@cache
def hours(data_dir: str) -> pd.DataFrame:
    return query_cleaned_inputs(
        data_dir,
        "SELECT d.*, holiday FROM day_ahead d LEFT JOIN holidays ON holiday_date = ds::DATE",
    )


def split(
    df: pd.DataFrame, start: str, cutoff: str, end: str = "2200-01-01"
) -> pd.DataFrame:
    df = df[(df.ds > start) & (df.ds < end)]
    return df.assign(split=np.where(df.ds < cutoff, "train", "test"))


def fit(
    x: pd.DataFrame, y: pd.Series, intercept: bool = True
) -> tuple[float, pd.Series]:
    mean_x = x.mean() * intercept
    mean_y = y.mean() * intercept
    coefficients = pd.Series(
        np.linalg.lstsq((x - mean_x).to_numpy(float), y - mean_y, rcond=1e-12)[0],
        x.columns,
    )
    return mean_y - mean_x @ coefficients, coefficients


def predict(x: pd.DataFrame, y: pd.Series, train_mask: pd.Series) -> pd.Series:
    intercept, coefficients = fit(x[train_mask], y[train_mask])
    return intercept + x @ coefficients


def compute_error_metrics(y: pd.Series, yhat: pd.Series) -> dict[str, float]:
    ape = ((y - yhat) / y).abs()[y != 0]
    return {
        "mape": ape.mean(),
        "max_ape": ape.max(),
        "rmse": np.sqrt(((y - yhat) ** 2).mean()),
    }


def one_hot_encode(
    values: pd.Series, prefix: str, levels: range
) -> dict[str, pd.Series]:
    return {f"{prefix}_{level}": (values == level).astype(float) for level in levels}


def build_calendar_design_matrix(
    df: pd.DataFrame, workdays: bool = False
) -> pd.DataFrame:
    time = df.ds.dt
    degrees = {
        "heat_deg": (15 - df.temp_fcst).clip(0),
        "cool_deg": (df.temp_fcst - 18).clip(0),
    }
    days = (
        (time.weekday < 5, "workday", range(2))
        if workdays
        else (time.weekday, "weekday", range(7))
    )
    months = one_hot_encode(time.month, "month", range(1, 13))
    return pd.DataFrame(
        degrees
        | one_hot_encode(time.hour, "hour", range(24))
        | one_hot_encode(*days)
        | months
    )


def load_regression_hours(data_dir: str) -> pd.DataFrame:
    return hours(data_dir).dropna(subset="temp_fcst")


def iter_regression_series(data_dir: str) -> Iterator[tuple[int, pd.DataFrame]]:
    df = split(
        load_regression_hours(data_dir), "2014-01-15", "2017-12-01", "2018-12-20"
    )
    return (
        (series_id, series_df)
        for series_id, series_df in df.groupby("series_id")
        if (series_df.split == "train").any()
    )


@cache
def linear_scored(data_dir: str) -> pd.DataFrame:
    return pd.concat(
        series_df.assign(
            yhat=predict(
                build_calendar_design_matrix(series_df),
                series_df.y,
                series_df.split == "train",
            )
        )
        for _, series_df in iter_regression_series(data_dir)
    )


def linear_forecast(data_dir: str) -> pd.DataFrame:
    return linear_scored(data_dir)[["series_id", "ds", "split", "y", "yhat"]]


def linear_coefficients(data_dir: str, workdays: bool = False) -> pd.DataFrame:
    result = []
    for series_id, series_df in iter_regression_series(data_dir):
        train_df = series_df[series_df.split == "train"]
        _, coefficients = fit(
            build_calendar_design_matrix(train_df, workdays),
            train_df.y,
            intercept=not workdays,
        )
        result += [(series_id, *entry) for entry in coefficients.items()]
    return pd.DataFrame(result, columns=["series_id", "variable", "coefficient"])


def workday_linear_coefficients(data_dir: str) -> pd.DataFrame:
    return linear_coefficients(data_dir, workdays=True)


def linear_temperature_response(data_dir: str) -> pd.DataFrame:
    test_df = linear_scored(data_dir).query("split == 'test'")
    aggregations = {
        f"{stat}_{col}": (col, stat)
        for col in ("y", "yhat")
        for stat in ("mean", "min", "max")
    }
    bins = test_df.assign(temp_bin=np.floor(test_df.temp_fcst).astype(int)).groupby(
        ["series_id", "temp_bin"]
    )
    return bins.agg(n=("y", "size"), **aggregations).reset_index()


def linear_model_diagnostics(data_dir: str) -> pd.DataFrame:
    test_df = linear_scored(data_dir).query("split == 'test'")
    result = []
    dimensions = {
        "weekday": test_df.ds.dt.weekday,
        "hour": test_df.ds.dt.hour,
        "holiday": test_df.holiday.notna().astype(int),
    }
    for dimension, levels in dimensions.items():
        for (series_id, level), group_df in test_df.groupby(["series_id", levels]):
            result.append(
                (
                    series_id,
                    dimension,
                    level,
                    len(group_df),
                    group_df.y.mean(),
                    100 * compute_error_metrics(group_df.y, group_df.yhat)["mape"],
                )
            )
    return pd.DataFrame(
        result, columns=["series_id", "dimension", "level", "n", "mean_y", "mape_pct"]
    )


def next_day_forecast(data_dir: str) -> pd.DataFrame:
    temperatures = query_cleaned_inputs(
        data_dir,
        "SELECT series_id, ds, temp_fcst FROM load_series JOIN zones USING (zone_id)",
    )
    last_hours = hours(data_dir).groupby("series_id").ds.max()
    result = []
    for series_id, series_df in load_regression_hours(data_dir).groupby("series_id"):
        next_day = pd.date_range(
            last_hours[series_id].floor("D") + 24 * HOUR,
            periods=24,
            freq="h",
            unit="us",
        )
        next_day = pd.DataFrame({"series_id": series_id, "ds": next_day}).merge(
            temperatures, how="left"
        )
        intercept, coefficients = fit(
            build_calendar_design_matrix(series_df), series_df.y
        )
        yhat = (
            intercept + build_calendar_design_matrix(next_day).fillna(0) @ coefficients
        ).where(next_day.temp_fcst.notna())
        result.append(next_day.assign(yhat=yhat, n_train=len(series_df)))
    return pd.concat(result)


def rolling_backtest(data_dir: str) -> pd.DataFrame:
    result = []
    for series_id, series_df in load_regression_hours(data_dir).groupby("series_id"):
        design = build_calendar_design_matrix(series_df)
        for month, test_df in series_df.groupby(series_df.ds.dt.to_period("M")):
            train_mask = series_df.ds < month.start_time
            if train_mask.sum() >= 336:
                metrics = compute_error_metrics(
                    test_df.y, predict(design, series_df.y, train_mask)[test_df.index]
                )
                result.append(
                    (
                        series_id,
                        month.start_time.date(),
                        train_mask.sum(),
                        len(test_df),
                        metrics["mape"],
                        metrics["rmse"],
                    )
                )
    return pd.DataFrame(
        result,
        columns=["series_id", "month_start", "n_train", "n_test", "mape", "rmse"],
    )


def regional_models(data_dir: str) -> pd.DataFrame:
    df = query_cleaned_inputs(
        data_dir,
        "FROM regional JOIN zones USING (zone_id, ds) WHERE temp_fcst IS NOT NULL",
    )
    result = []
    for key, region_df in df.groupby(["zone_id", "region"]):
        train_mask = region_df.ds < "2017-12-01"
        if train_mask.any() and not train_mask.all():
            metrics = compute_error_metrics(
                region_df.y[~train_mask],
                predict(
                    build_calendar_design_matrix(region_df), region_df.y, train_mask
                )[~train_mask],
            )
            result.append(
                (*key, train_mask.sum(), (~train_mask).sum(), *metrics.values())
            )
    return pd.DataFrame(
        result,
        columns=["zone_id", "region", "n_train", "n_test", "mape", "max_ape", "rmse"],
    )


def forward_feature_selection(data_dir: str) -> pd.DataFrame:
    complete_df = hours(data_dir).dropna(subset=["y_lag_1d", "y_lag_1w", "temp_fcst"])
    df = split(complete_df, "2014-01-15", "2017-12-01", "2018-12-20")
    group_patterns = {
        "degrees": "_deg",
        **{
            name: name
            for name in ("holiday", "hour", "lag_1d", "lag_1w", "month", "weekday")
        },
    }
    result = []
    for series_id, series_df in df.groupby("series_id"):
        train_mask = series_df.split == "train"
        if train_mask.sum() < 336 or train_mask.all():
            continue
        design = build_calendar_design_matrix(series_df).assign(
            lag_1d=series_df.y_lag_1d, lag_1w=series_df.y_lag_1w
        )
        design["holiday"] = series_df.holiday.notna().astype(float)
        selected, rmse = (
            [],
            compute_error_metrics(
                series_df.y[~train_mask], series_df.y[train_mask].mean()
            )["rmse"],
        )
        result.append((series_id, 0, "intercept", rmse))
        while candidates := [
            group for group in group_patterns if group not in selected
        ]:
            candidate_rmse = {}
            for group in candidates:
                features = design.filter(
                    regex="|".join(group_patterns[name] for name in [*selected, group])
                )
                candidate_rmse[group] = compute_error_metrics(
                    series_df.y[~train_mask],
                    predict(features, series_df.y, train_mask)[~train_mask],
                )["rmse"]
            best_group = min(candidate_rmse, key=candidate_rmse.get)
            if rmse - candidate_rmse[best_group] <= max(0.01 * rmse, 1e-6):
                break
            selected, rmse = [*selected, best_group], candidate_rmse[best_group]
            result.append((series_id, len(selected), best_group, rmse))
    return pd.DataFrame(
        result, columns=["series_id", "round_no", "feature_group", "test_rmse"]
    )


def robust_heating_gradient(data_dir: str) -> pd.DataFrame:
    """Fit the heating gradient with Huber's algorithm: iterate ordinary least squares on clipped residuals."""
    result = []
    for series_id, series_df in load_regression_hours(data_dir).groupby("series_id"):
        heat_deg = (15 - series_df.temp_fcst).clip(0).to_numpy()
        y = series_df.y.to_numpy()
        if len(y) < 336 or len(set(heat_deg)) < 2 or len(set(y)) < 2:
            continue
        x = np.column_stack([np.ones(len(y)), heat_deg])
        pseudoinverse = np.linalg.pinv(x)
        coefficients = ols_coefficients = pseudoinverse @ y
        delta = 1.345 * np.sqrt(np.mean((y - x @ ols_coefficients) ** 2))
        for _ in range(500):
            coefficients = coefficients + pseudoinverse @ np.clip(
                y - x @ coefficients, -delta, delta
            )
        result.append((series_id, len(y), ols_coefficients[1], delta, *coefficients))
    return pd.DataFrame(
        result,
        columns=["series_id", "n", "plain_gradient", "delta", "base_load", "gradient"],
    )


def fit_seasonal_models(
    data_dir: str, lag: bool = False, holidays: bool = False
) -> Iterator[tuple[pd.DataFrame, pd.Series]]:
    """Yield each fitted series' rows, with component and forecast columns added, and its coefficients."""
    df = split(
        hours(data_dir).dropna(subset=["y_lag_1d"] if lag else ["y"]),
        "2013-01-07",
        "2017-05-01",
    )
    for _, series_df in df.groupby("series_id"):
        train_df = series_df[series_df.split == "train"]
        if len(train_df) < 336:
            continue
        include_yearly = (
            train_df.ds.max() - train_df.ds.min() >= 730 * 24 * HOUR
            and train_df.ds.dt.month.nunique() == 12
        )
        time = (series_df.ds - pd.Timestamp("2017-01-01")) / HOUR
        design = {"trend": time / 1000}
        for name, period, order in (
            ("daily", 24, 4),
            ("weekly", 168, 3),
            ("yearly", 365.25 * 24, 10 * include_yearly),
        ):
            for k in range(1, order + 1):
                design |= {
                    f"{name} {trig_fn} {k}": trig_fn(2 * np.pi * k * time / period)
                    for trig_fn in (np.sin, np.cos)
                }
        if lag:
            design["lag"] = series_df.y_lag_1d
        if holidays:
            design |= {
                f"={name}": (series_df.holiday == name) * 1.0
                for name in train_df.holiday.dropna().unique()
            }
        design = pd.DataFrame(design)
        intercept, coefficients = fit(design.loc[train_df.index], train_df.y)
        terms = design * coefficients
        components = {
            name: terms.filter(regex=f"^{name}").sum(axis=1)
            for name in ("daily", "weekly", "yearly")
        }
        yield series_df.assign(
            trend=intercept + terms.trend,
            **components,
            yhat=intercept + terms.sum(axis=1),
        ), coefficients


def score_seasonal_models(
    data_dir: str, lag: bool = False, holidays: bool = False
) -> pd.DataFrame:
    return pd.concat(
        series_df for series_df, _ in fit_seasonal_models(data_dir, lag, holidays)
    )


def seasonal_forecast(data_dir: str) -> pd.DataFrame:
    return score_seasonal_models(data_dir)[["series_id", "ds", "split", "y", "yhat"]]


def seasonal_lag_forecast(data_dir: str) -> pd.DataFrame:
    return score_seasonal_models(data_dir, lag=True)[
        ["series_id", "ds", "split", "y", "y_lag_1d", "yhat"]
    ]


def seasonal_holiday_forecast(data_dir: str) -> pd.DataFrame:
    return score_seasonal_models(data_dir, True, True)[
        ["series_id", "ds", "split", "holiday", "y", "y_lag_1d", "yhat"]
    ]


def seasonal_components(data_dir: str) -> pd.DataFrame:
    test_df = score_seasonal_models(data_dir).query("split == 'test'")
    return test_df[["series_id", "ds", "trend", "daily", "weekly", "yearly", "yhat"]]


def seasonal_holiday_effects(data_dir: str) -> pd.DataFrame:
    result = [
        (series_df.series_id.iloc[0], name, n_hours, coefficients[f"={name}"])
        for series_df, coefficients in fit_seasonal_models(data_dir, True, True)
        for name, n_hours in series_df.holiday[series_df.split == "train"]
        .value_counts()
        .items()
    ]
    return pd.DataFrame(
        result, columns=["series_id", "holiday", "n_hours", "effect_mw"]
    )


def seasonal_intervals(data_dir: str) -> pd.DataFrame:
    result = []
    for series_df, _ in fit_seasonal_models(data_dir):
        lower_offset, upper_offset = np.quantile(
            (series_df.y - series_df.yhat)[series_df.split == "train"], [0.1, 0.9]
        )
        test_df = series_df.loc[
            series_df.split == "test", ["series_id", "ds", "y", "yhat"]
        ]
        result.append(
            test_df.assign(
                yhat_lower=test_df.yhat + lower_offset,
                yhat_upper=test_df.yhat + upper_offset,
            )
        )
    return pd.concat(result)


def seasonal_model_study(data_dir: str) -> pd.DataFrame:
    models = {
        "seasonal": (False, False),
        "with_lag": (True, False),
        "with_holidays": (True, True),
    }
    result = [
        (
            series_id,
            name,
            len(test_df),
            *compute_error_metrics(test_df.y, test_df.yhat).values(),
        )
        for name, options in models.items()
        for series_id, test_df in score_seasonal_models(data_dir, *options)
        .query("split == 'test'")
        .groupby("series_id")
    ]
    return pd.DataFrame(
        result, columns=["series_id", "model_name", "n", "mape", "max_ape", "rmse"]
    )


def seasonal_posterior_uncertainty(data_dir: str) -> pd.DataFrame:
    """Compute uncertainty intervals from the closed-form posterior by inverting the full precision matrix."""
    result, z_score = [], 1.2815515655446004
    for series_df, _ in fit_seasonal_models(data_dir):
        train_mask, y = (series_df.split == "train").to_numpy(), series_df.y[
            series_df.split == "train"
        ].to_numpy()
        time = ((series_df.ds - series_df.ds[train_mask].max()) / HOUR).to_numpy()
        terms = [("trend", 0, np.ones(len(series_df))), ("trend", 1, time / 8766)]
        for name, period, order in (
            ("daily", 24, 4),
            ("weekly", 168, 3),
            ("yearly", 8766, 10),
        ):
            for k in range(1, order + 1):
                terms += [
                    (name, k, trig_fn(2 * np.pi * k * time / period))
                    for trig_fn in (np.sin, np.cos)
                ]
        names, orders, x = map(np.array, zip(*terms))
        x_train, x_test, y_rms = (
            x.T[train_mask],
            x.T[~train_mask],
            np.sqrt(np.mean(y**2)),
        )

        def robust_variance(values, y_rms=y_rms):
            return (
                max(
                    np.ptp(np.quantile(values, [0.1, 0.9])) / (2 * z_score),
                    1e-4 * y_rms,
                )
                ** 2
            )

        def compute_posterior(
            variance,
            x_train=x_train,
            y=y,
            prior_precision=np.diag(4 * orders**2 / robust_variance(y)),
        ):
            precision = x_train.T @ x_train / variance + prior_precision
            return np.linalg.solve(precision, x_train.T @ y / variance), np.linalg.inv(
                precision
            )

        residuals = pd.Series(
            y - x_train @ compute_posterior(robust_variance(y))[0],
            series_df.ds[train_mask],
        )
        noise_variance = robust_variance(residuals)
        sign_correlation = np.sign(residuals * residuals.shift(freq=HOUR)).mean()
        autocorrelation = max(0, np.sin(np.pi / 2 * sign_correlation))
        mean, covariance = compute_posterior(
            noise_variance
            / max((1 - autocorrelation) / (1 + autocorrelation), 1 / len(y))
        )

        intervals = series_df.loc[~train_mask, ["series_id", "ds", "y"]].copy()
        for name in ("trend", "daily", "weekly", "yearly", "yhat"):
            x_component = x_test * ((names == name) | (name == "yhat"))
            intervals[name], variance = x_component @ mean, np.sum(
                x_component @ covariance * x_component, axis=1
            )
            intervals[f"{name}_lower"] = intervals[name] - z_score * np.sqrt(variance)
            intervals[f"{name}_upper"] = intervals[name] + z_score * np.sqrt(variance)
        margin = z_score * np.sqrt(variance + noise_variance)
        result.append(
            intervals.assign(
                y_lower=intervals.yhat - margin, y_upper=intervals.yhat + margin
            )
        )
    return pd.concat(result)


def clipped_load_statistics(data_dir: str) -> pd.DataFrame:
    readings = query_cleaned_inputs(
        data_dir,
        "SELECT series_id, date_trunc('month', ds)::DATE AS month_start, y FROM readings",
    )
    return compute_clipped_statistics(readings, ["series_id", "month_start"])


def compute_clipped_statistics(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    result = []
    for key, group_df in df.groupby(keys):
        values, n_rounds = group_df.y.to_numpy(), 0
        while len(
            inliers := values[abs(values - values.mean()) <= 3 * values.std()]
        ) < len(values):
            values, n_rounds = inliers, n_rounds + 1
        result.append(
            (
                *key,
                len(group_df),
                len(values),
                n_rounds,
                values.mean(),
                values.std(),
                values.min(),
                values.max(),
            )
        )
    return pd.DataFrame(
        result,
        columns=[*keys, "n", "n_kept", "n_rounds", "mean_y", "std_y", "min_y", "max_y"],
    )


def indicator_features(data_dir: str) -> pd.DataFrame:
    df = sql(data_dir, ENCODED_FEATURES)
    holiday_names = sorted(
        sql(data_dir, "SELECT DISTINCT holiday FROM holidays").holiday
    )
    levels = {
        "month": range(1, 13),
        "weekday": range(7),
        "hour": range(24),
        "holiday": holiday_names,
    }
    *calendar_flags, holiday_flags = (
        pd.DataFrame(
            np.stack(df.pop(f"{field}_flags")),
            columns=[f"{field}_{level}" for level in levels[field]],
        )
        for field in levels
    )
    return pd.concat(
        [df.drop(columns="is_holiday"), *calendar_flags, df.is_holiday, holiday_flags],
        axis=1,
    )


def _parse_issue_time(fields: list[str]) -> datetime | None:
    text = ";".join(fields[:2])
    try:
        return (
            datetime.strptime(text, "%Y-%m-%d;%H:%M")
            if len(text) == 16 and text.isascii()
            else None
        )
    except ValueError:
        return None


def _read_archive(payload: bytes | None) -> dict:
    if payload is None:
        return {"status": "no_payload"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        text = archive.read("weather.csv", PASSWORD.encode()).decode()
    except KeyError:
        return {"status": "no_member"}
    except (zipfile.BadZipFile, RuntimeError):
        return {"status": "unreadable"}
    header, *lines = re.split("\r?\n", text)
    header_matches = [
        re.fullmatch(r"X(.+)Th\+(0|24)", name.strip(" ")) for name in header.split(";")
    ]
    records, lines = [], [
        [field.strip(" ") for field in line.split(";")] for line in lines if line
    ]
    for fields in lines:
        cells = {
            match.groups(): field
            for match, field in zip(header_matches, fields)
            if match and field not in ("", "NA", "NaN")
        }
        all_numeric = all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field) for field in cells.values()
        )
        if (
            len(fields) == len(header_matches)
            and _parse_issue_time(fields)
            and all_numeric
        ):
            records.append((_parse_issue_time(fields), cells))
    stations = {match[1] for match in header_matches if match}
    return {
        "status": "ok",
        "encrypted": archive.getinfo("weather.csv").flag_bits % 2 == 1,
        "n_stations": len(stations),
        "n_accepted": len(records),
        "n_rejected": len(lines) - len(records),
        "first_issue": min((time for time, _ in records), default=None),
        "last_issue": max((time for time, _ in records), default=None),
        "values": {
            (station, time): [
                float(cells.get((station, lead), "nan")) for lead in ("0", "24")
            ]
            for time, cells in records
            for station in stations
        },
    }


def _load_archives(data_dir: str) -> list[dict]:
    files = sql(
        data_dir,
        "SELECT DISTINCT file_id, zone_id, payload FROM weather_archives ORDER BY file_id",
    )
    return [file | _read_archive(file["payload"]) for file in files.to_dict("records")]


def weather_archive_audit(data_dir: str) -> pd.DataFrame:
    columns = [
        "file_id",
        "status",
        "encrypted",
        "n_stations",
        "n_accepted",
        "n_rejected",
        "first_issue",
        "last_issue",
    ]
    return pd.DataFrame(_load_archives(data_dir), columns=columns)


def ingest_weather_archives(data_dir: str) -> pd.DataFrame:
    latest_by_key = {
        (archive["zone_id"], *key): (*values, archive["file_id"])
        for archive in _load_archives(data_dir)
        for key, values in archive.get("values", {}).items()
    }
    columns = ["zone_id", "station_id", "issued_at", "temp_obs", "temp_fcst", "file_id"]
    return pd.DataFrame(
        [(*key, *values) for key, values in latest_by_key.items()], columns=columns
    )


def _parse_target_time(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _read_target_archive(payload: bytes) -> dict:
    try:
        text = (
            zipfile.ZipFile(io.BytesIO(payload))
            .read("temperature.csv", PASSWORD.encode())
            .decode()
        )
    except (KeyError, zipfile.BadZipFile, RuntimeError):
        return {"status": "failed", "numbers": []}
    header, *lines = re.split("\r?\n", text)
    column_names, *lines = (
        [field.strip(" ") for field in line.split(",")]
        for line in (header, *filter(None, lines))
    )
    temperatures, n_accepted = [], 0
    for time, *fields in lines:
        cells = [
            (name, field)
            for name, field in zip(column_names[1:], fields)
            if name.endswith(("_0", "_24"))
        ]
        cells = [
            (name, field) for name, field in cells if field not in ("", "NA", "NaN")
        ]
        all_numeric = all(
            re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field) for _, field in cells
        )
        if (
            len(fields) + 1 == len(column_names)
            and _parse_target_time(time)
            and all_numeric
        ):
            n_accepted += 1
            temperatures += [
                (*name.rsplit("_", 1), _parse_target_time(time), float(field))
                for name, field in cells
            ]
    return {
        "status": "ok",
        "n_accepted": n_accepted,
        "n_rejected": len(lines) - n_accepted,
        "numbers": temperatures,
    }


@cache
def _load_target_archives(data_dir: str) -> list[dict]:
    files = sql(
        data_dir,
        "SELECT DISTINCT * FROM target_weather_archives WHERE payload IS NOT NULL ORDER BY file_id",
    )
    return [
        file | _read_target_archive(file["payload"])
        for file in files.to_dict("records")
    ]


def ingest_target_time_weather(data_dir: str) -> pd.DataFrame:
    latest_by_key = {}
    for archive in _load_target_archives(data_dir):
        for station, lead, time, value in archive["numbers"]:
            row = latest_by_key.setdefault(
                (archive["zone_id"], station, time), [np.nan, np.nan, None]
            )
            row[lead == "24"], row[2] = value, archive["file_id"]
    columns = ["zone_id", "station_id", "ds", "temp_obs", "temp_fcst", "file_id"]
    return pd.DataFrame(
        [(*key, *values) for key, values in latest_by_key.items()], columns=columns
    )


def parse_csv_cells(text: str, sep: str) -> Iterator[tuple]:
    records = csv.reader(io.StringIO(text, newline="\n"), delimiter=sep)
    header = [name.strip(" ") for name in next(records, [])]
    for record_no, fields in enumerate(records, 2):
        for column_no, value in enumerate(
            (field.strip(" ") for field in fields if len(fields) == len(header)), 1
        ):
            value_number = (
                float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
            )
            value_text = None if value in ("", "NA", "NaN") else value
            yield record_no, column_no, header[
                column_no - 1
            ], value_text, value_number, _parse_target_time(value)


def ingest_zipped_csv(data_dir: str) -> pd.DataFrame:
    members = {
        "weather_archives": ("weather.csv", ";"),
        "target_weather_archives": ("temperature.csv", ","),
    }
    rows = []
    for table, (member, sep) in members.items():
        for file_id, payload in (
            sql(data_dir, f"SELECT DISTINCT file_id, payload FROM {table}")
            .dropna()
            .values
        ):
            try:
                text = (
                    zipfile.ZipFile(io.BytesIO(payload))
                    .read(member, PASSWORD.encode())
                    .decode(errors="replace")
                )
            except (zipfile.BadZipFile, KeyError, RuntimeError):
                continue
            rows += [(table, file_id, *cell) for cell in parse_csv_cells(text, sep)]
    location_columns = [
        "source_table",
        "file_id",
        "record_no",
        "column_no",
        "column_name",
    ]
    return pd.DataFrame(
        rows, columns=[*location_columns, "value_text", "value_number", "value_time"]
    )


def load_typed_tables(data_dir: str) -> dict[str, pd.DataFrame]:
    return {
        "hourly_files": sql(data_dir, ingestion_sql.HOURLY_FILE_VALUES),
        "regional_files": sql(data_dir, ingestion_sql.REGIONAL_FILE_VALUES),
        "weather_archives": ingest_weather_archives(data_dir),
        "target_weather_archives": ingest_target_time_weather(data_dir),
        "tariff_files": sql(data_dir, ingestion_sql.TARIFF_CALENDAR),
    }


def _is_tariff(line: str) -> bool:
    day, *rest = (field.strip(" ") for field in line.split("\t"))
    return (
        len(rest) == 1
        and rest[0] != ""
        and _parse_target_time(f"{day} 00:00:00") is not None
    )


def delivery_ledger(data_dir: str) -> pd.DataFrame:
    """Return ingestion statistics for each file in the five source file tables."""
    rejected_counts = sql(data_dir, ingestion_sql.REJECTED_LOAD_LINES).value_counts(
        ["source_table", "file_id"]
    )
    archives = {
        ("weather_archives", file["file_id"]): file for file in _load_archives(data_dir)
    }
    archives |= {
        ("target_weather_archives", file["file_id"]): file
        for file in _load_target_archives(data_dir)
    }
    result = []
    for table, typed_df in load_typed_tables(data_dir).items():
        content_expr = (
            "encode(csv_text)"
            if table in ("hourly_files", "regional_files")
            else "payload"
        )
        for file_id, payload in (
            sql(data_dir, f"SELECT DISTINCT file_id, {content_expr} FROM {table}")
            .dropna()
            .values
        ):
            if archive := archives.get((table, file_id)):
                stats = (
                    archive["status"] == "ok",
                    archive.get("n_accepted", 0),
                    archive.get("n_rejected", 0),
                )
            else:
                lines = list(
                    filter(None, re.split("\r?\n", payload.decode("latin-1"))[1:])
                )
                n_rejected = (
                    sum(not _is_tariff(line) for line in lines)
                    if table == "tariff_files"
                    else 0
                )
                n_rejected += rejected_counts.get((table, file_id), 0)
                stats = True, len(lines) - n_rejected, n_rejected
            result.append(
                (
                    table,
                    file_id,
                    len(payload),
                    *stats,
                    (typed_df.file_id == file_id).sum(),
                )
            )
    columns = [
        "source_table",
        "file_id",
        "n_bytes",
        "readable",
        "n_accepted",
        "n_rejected",
        "n_current",
    ]
    return pd.DataFrame(result, columns=columns)


def prepare_dataset_issue_time(data_dir: str) -> pd.DataFrame:
    weather_df = ingest_weather_archives(data_dir).merge(
        query_cleaned_inputs(data_dir, "FROM members")
    )
    zone_temperatures = {
        key: [
            round(
                (group_df[col] * group_df.weight).sum(
                    min_count=group_df.n_stations.iloc[0]
                ),
                6,
            )
            for col in ("temp_fcst", "temp_obs")
        ]
        for key, group_df in weather_df.groupby(["zone_id", "issued_at"])
    }
    load_df = query_cleaned_inputs(
        data_dir,
        "SELECT zone_id, ds, y, holiday FROM regional LEFT JOIN holidays ON holiday_date = ds::DATE"
        " WHERE region = 'NAT' AND minute(ds) = 0",
    )
    result = [
        (
            *row,
            *zone_temperatures.get((row.zone_id, row.ds - 24 * HOUR), [np.nan, np.nan]),
        )
        for row in load_df.itertuples(index=False)
        if (row.zone_id, row.ds) in zone_temperatures
    ]
    prepared_df = pd.DataFrame(
        result, columns=[*load_df.columns, "temp_fcst", "temp_obs_lag_1d"]
    )
    return prepared_df.dropna(subset="temp_obs_lag_1d")
